-- uses: apply_overrides, peak_window
-- Final segment (default 1), decayed amount and effort target per user.
WITH settings AS (
    SELECT segment, arg_min(base_effort * (1 + uplift_buffer + extra_buffer), rule_order) AS target
    FROM segment_rules GROUP BY segment
)
SELECT a.user_id, CAST(coalesce(a.segment, 1) AS INTEGER) AS segment,
       CAST(coalesce(w.decayed_amount, 0) AS DOUBLE) AS decayed_amount, s.target
FROM apply_overrides a
LEFT JOIN peak_window w ON w.user_id = a.user_id
LEFT JOIN settings s ON s.segment = coalesce(a.segment, 1)
