-- uses: segment_population
-- Segment of the matching rule with the highest rule_order; no match gives NULL.
SELECT p.user_id, CAST(arg_max(r.segment, r.rule_order) AS INTEGER) AS rule_segment
FROM segment_population p
LEFT JOIN segment_rules r
  ON r.is_payer = p.is_payer AND p.login_recency < r.max_login_recency
 AND p.effort BETWEEN r.effort_lo AND r.effort_hi AND p.bucket BETWEEN r.bucket_lo AND r.bucket_hi
 AND p.level BETWEEN r.level_lo AND r.level_hi
GROUP BY p.user_id
