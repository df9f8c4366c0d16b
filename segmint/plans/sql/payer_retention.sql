-- Payers by month of their first purchase: how many buy in each later month, and their revenue.
WITH p AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, amount, CAST(date_trunc('month', day) AS DATE) AS month
    FROM purchases WHERE status = 1
), c AS (
    SELECT user_id, min(month) AS cohort FROM p GROUP BY user_id
), k AS (
    SELECT cohort, count(*) AS payers FROM c GROUP BY cohort
), g AS (
    SELECT cohort, payers, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM p)) + 1)) AS month_no FROM k
), m AS (
    SELECT cohort, date_diff('month', cohort, month) AS month_no, count(DISTINCT p.user_id) AS active, sum(amount) AS revenue
    FROM p JOIN c ON c.user_id = p.user_id GROUP BY ALL
)
SELECT g.cohort, CAST(g.month_no AS INTEGER) AS month_no, payers, coalesce(active, 0) AS active,
       coalesce(active, 0) / payers AS retention, CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY g.cohort ORDER BY g.month_no) AS DECIMAL(28, 2)) AS revenue_to_date
FROM g LEFT JOIN m ON m.cohort = g.cohort AND m.month_no = g.month_no
