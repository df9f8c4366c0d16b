-- uses: peak_window, effort_scores, churn_cohorts
-- Payers first, then the snapshot cohorts; the earliest source of a user wins.
WITH snap AS (
    SELECT DISTINCT ON (user_id) user_id, level, login_recency FROM user_snapshot WHERE day = DATE '2025-09-01'
), pop AS (
    SELECT w.user_id, 'payer' AS cohort, 1 AS is_payer, e.effort, e.bucket, w.decayed_amount
    FROM peak_window w LEFT JOIN effort_scores e ON e.user_id = w.user_id
    UNION ALL
    SELECT c.user_id, c.cohort, CASE WHEN c.cohort = 'non_payer' THEN 0 ELSE 1 END, 0.0,
           CAST(floor(100 * CAST(('0x' || substr(md5('42|bucket|' || CAST(c.user_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0) AS INTEGER),
           0.0
    FROM churn_cohorts c WHERE NOT EXISTS (SELECT 1 FROM peak_window w WHERE w.user_id = c.user_id)
)
SELECT p.user_id, p.cohort, CAST(p.is_payer AS INTEGER) AS is_payer, CAST(p.effort AS DOUBLE) AS effort,
       CAST(p.bucket AS INTEGER) AS bucket, s.level, s.login_recency, CAST(p.decayed_amount AS DOUBLE) AS decayed_amount
FROM pop p LEFT JOIN snap s ON s.user_id = p.user_id
