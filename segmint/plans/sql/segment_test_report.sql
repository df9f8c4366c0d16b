-- uses: segment_users
-- Promotion revenue per user of segments whose rules differ only in their bucket ranges.
WITH r AS (
    SELECT user_id, sum(CAST(amount AS DOUBLE)) AS revenue
    FROM (SELECT DISTINCT ON (event_id) * FROM purchases WHERE status = 1 AND day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06')
    GROUP BY user_id
), s AS (
    SELECT segment, count(*) AS n, avg(coalesce(revenue, 0)) AS m, var_samp(coalesce(revenue, 0)) AS v
    FROM segment_users LEFT JOIN r USING (user_id) GROUP BY segment
), t AS (
    SELECT c.rule_order AS control_rule, t.rule_order AS test_rule, c.segment AS control_segment, t.segment AS test_segment,
           coalesce(a.n, 0) AS control_users, coalesce(b.n, 0) AS test_users, a.m AS control_mean, b.m AS test_mean,
           b.m - a.m AS difference, CASE WHEN a.n > 1 AND b.n > 1 THEN sqrt(a.v / a.n + b.v / b.n) END AS std_error
    FROM segment_rules c JOIN segment_rules t
      ON c.rule_order < t.rule_order AND c.segment <> t.segment AND (c.bucket_lo <> t.bucket_lo OR c.bucket_hi <> t.bucket_hi)
     AND (c.is_payer, c.max_login_recency, c.effort_lo, c.effort_hi, c.level_lo, c.level_hi)
       = (t.is_payer, t.max_login_recency, t.effort_lo, t.effort_hi, t.level_lo, t.level_hi)
    LEFT JOIN s a ON a.segment = c.segment LEFT JOIN s b ON b.segment = t.segment
)
SELECT *, difference / nullif(std_error, 0) AS z FROM t
