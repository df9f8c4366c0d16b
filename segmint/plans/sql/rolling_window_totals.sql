-- uses: daily_purchase_grid
-- Trailing 67-day totals on every history day of every payer.
WITH r AS (
    SELECT user_id, day,
           min(day) OVER w AS ws, sum(amount) OVER w AS a, sum(score) OVER w AS s,
           row_number() OVER (PARTITION BY user_id ORDER BY day) AS rn
    FROM daily_purchase_grid
    WINDOW w AS (PARTITION BY user_id ORDER BY day ROWS BETWEEN 66 PRECEDING AND CURRENT ROW)
)
SELECT user_id, day,
       CASE WHEN rn >= 67 THEN ws END AS window_start,
       CAST(CASE WHEN rn >= 67 THEN a END AS DECIMAL(28,2)) AS amount_67,
       CASE WHEN rn >= 67 THEN s END AS score_67,
       CAST(DATE '2025-08-31' - day + 1 AS INTEGER) AS recency
FROM r
