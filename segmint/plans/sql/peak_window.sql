-- Each payer's best recency-weighted 67-day purchase window of the history year,
-- computed on the dense grid of every payer and history day.
WITH paid AS (
    SELECT DISTINCT ON (event_id) user_id, day, amount
    FROM purchases
    WHERE status = 1 AND day BETWEEN DATE '2024-09-01' AND DATE '2025-08-31'
), daily AS (
    SELECT p.user_id, p.day, sum(p.amount) AS amount, sum(coalesce(o.coins, 0))::BIGINT AS coins
    FROM paid p LEFT JOIN offers o ON o.price = CAST(ceil(p.amount) AS INTEGER)
    GROUP BY p.user_id, p.day
), grid AS (
    SELECT u.user_id, CAST(g.day AS DATE) AS day
    FROM (SELECT DISTINCT user_id FROM daily) u,
         generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-08-31', INTERVAL 1 DAY) g(day)
), filled AS (
    SELECT g.user_id, g.day, coalesce(d.amount, 0) AS amount, coalesce(d.coins, 0) AS coins
    FROM grid g LEFT JOIN daily d ON d.user_id = g.user_id AND d.day = g.day
), rolled AS (
    SELECT user_id, day,
           sum(amount) OVER w AS w_amount,
           sum(coins) OVER w AS w_coins,
           min(day) OVER w AS window_start,
           row_number() OVER (PARTITION BY user_id ORDER BY day) AS rn
    FROM filled
    WINDOW w AS (PARTITION BY user_id ORDER BY day ROWS BETWEEN 66 PRECEDING AND CURRENT ROW)
), windows AS (
    SELECT user_id, window_start, day AS window_end, w_amount AS amount,
           CAST(0.12 AS DOUBLE) * CAST(w_coins AS DOUBLE) AS score,
           CAST(DATE '2025-08-31' - day + 1 AS INTEGER) AS recency
    FROM rolled WHERE rn >= 67
), decayed AS (
    SELECT *, CAST(0.5 AS DOUBLE) / (1 + exp(CAST(0.07 AS DOUBLE) * CAST(recency - 100 AS DOUBLE))) + CAST(0.5 AS DOUBLE) AS decay
    FROM windows
), ranked AS (
    SELECT *, max(amount) OVER (PARTITION BY user_id) AS peak_amount,
           row_number() OVER (PARTITION BY user_id ORDER BY decay * score DESC, window_end DESC) AS pick
    FROM decayed
)
SELECT user_id, window_start, window_end, CAST(amount AS DECIMAL(28,2)) AS amount, score, recency, decay,
       decay * CAST(amount AS DOUBLE) AS decayed_amount, decay * score AS decayed_score,
       CAST(peak_amount AS DECIMAL(28,2)) AS peak_amount
FROM ranked WHERE pick = 1
