-- Users with more than 1,000 paid promotion spins.
WITH s AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, bet FROM spins
    WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
)
SELECT user_id, CAST(count(*) AS BIGINT) AS bets, CAST(sum(bet) AS BIGINT) AS wager
FROM s WHERE bet > 0 GROUP BY user_id HAVING count(*) > 1000
