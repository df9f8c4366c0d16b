-- Non-payer and churned-payer cohorts of the anchor-day snapshot, without history payers.
WITH snap AS (
    SELECT DISTINCT ON (user_id) * FROM user_snapshot WHERE day = DATE '2025-09-01'
), payers AS (
    SELECT DISTINCT user_id FROM purchases WHERE status = 1 AND day BETWEEN DATE '2024-09-01' AND DATE '2025-08-31'
), c AS (
    SELECT user_id,
           CASE WHEN level >= 25 AND (purchase_count = 0 OR (login_recency <= 365 AND purchase_recency > 365)) THEN 'non_payer'
                WHEN purchase_count > 0 AND login_recency > 365 THEN 'churned_payer' END AS cohort,
           level, login_recency
    FROM snap
)
SELECT c.* FROM c WHERE cohort IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payers p WHERE p.user_id = c.user_id)
