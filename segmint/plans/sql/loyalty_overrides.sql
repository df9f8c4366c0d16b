-- Users forced into gold (tier 3) or platinum-plus by loyalty tier and yearly revenue.
WITH snap AS (
    SELECT DISTINCT ON (user_id) * FROM user_snapshot WHERE day = DATE '2025-09-01'
), rev AS (
    SELECT user_id, sum(amount) AS revenue FROM (
        SELECT DISTINCT ON (event_id) user_id, amount FROM purchases
        WHERE status = 1 AND day BETWEEN DATE '2024-09-01' AND DATE '2025-08-31'
    ) GROUP BY user_id
), j AS (
    SELECT s.*, CAST(coalesce(r.revenue, 0) AS DECIMAL(28,2)) AS rev FROM snap s LEFT JOIN rev r ON r.user_id = s.user_id
)
SELECT user_id, loyalty_tier, rev AS revenue, CASE WHEN loyalty_tier = 3 THEN 11 ELSE 12 END AS segment
FROM j
WHERE (loyalty_tier < 3 AND purchase_recency > 365 AND purchase_max > 50)
   OR (loyalty_tier = 3 AND rev < 50)
   OR (loyalty_tier > 3 AND rev < 200)
