-- Zero-filled daily purchase amount and score per payer over the history year.
WITH paid AS (
    SELECT DISTINCT ON (event_id) user_id, day, amount FROM purchases
    WHERE status = 1 AND day BETWEEN DATE '2024-09-01' AND DATE '2025-08-31'
), daily AS (
    SELECT p.user_id, p.day, sum(p.amount) AS amount, CAST(sum(coalesce(o.coins, 0)) AS BIGINT) AS coins
    FROM paid p LEFT JOIN offers o ON o.price = CAST(ceil(p.amount) AS INTEGER)
    GROUP BY p.user_id, p.day
), grid AS (
    SELECT u.user_id, CAST(g.day AS DATE) AS day
    FROM (SELECT DISTINCT user_id FROM daily) u,
         generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-08-31', INTERVAL 1 DAY) AS g(day)
)
SELECT g.user_id, g.day, CAST(coalesce(d.amount, 0) AS DECIMAL(28,2)) AS amount,
       CAST(0.12 AS DOUBLE) * CAST(coalesce(d.coins, 0) AS DOUBLE) AS score
FROM grid g LEFT JOIN daily d ON d.user_id = g.user_id AND d.day = g.day
