-- The 20 accounts with the most promotion spins and their share of spins and wager.
WITH s AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, bet FROM spins
    WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
), u AS (
    SELECT user_id, count(*) AS spins, sum(bet) AS wager FROM s GROUP BY user_id
), r AS (
    SELECT *, row_number() OVER (ORDER BY spins DESC, user_id) AS rank,
           sum(spins) OVER () AS all_spins, sum(wager) OVER () AS all_wager
    FROM u
)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(spins AS BIGINT) AS spins, CAST(wager AS BIGINT) AS wager,
       CAST(spins AS DOUBLE) / nullif(CAST(all_spins AS DOUBLE), 0) AS spin_share,
       CAST(wager AS DOUBLE) / nullif(CAST(all_wager AS DOUBLE), 0) AS wager_share
FROM r WHERE rank <= 20
