-- Bet counts per user, day, level and average bet over the promotion.
WITH r AS (
    SELECT DISTINCT * FROM spin_totals WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
)
SELECT user_id, day, level, CAST(bet_total AS DOUBLE) / CAST(bet_count AS DOUBLE) AS avg_bet,
       CAST(sum(bet_count) AS BIGINT) AS bet_count, CAST(sum(bet_total) AS BIGINT) AS wager
FROM r GROUP BY user_id, day, level, CAST(bet_total AS DOUBLE) / CAST(bet_count AS DOUBLE)
