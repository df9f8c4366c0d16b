-- uses: classify_by_rules, loyalty_overrides
-- Rule segments with the loyalty overrides upserted.
SELECT coalesce(o.user_id, b.user_id) AS user_id,
       CAST(CASE WHEN o.user_id IS NOT NULL THEN o.segment ELSE b.rule_segment END AS INTEGER) AS segment,
       o.user_id IS NOT NULL AS overridden
FROM classify_by_rules b FULL OUTER JOIN loyalty_overrides o ON o.user_id = b.user_id
