-- Exact promotion bet quantiles per level.
WITH s AS (
    SELECT DISTINCT ON (event_id) event_id, level, bet FROM spins
    WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
)
SELECT level, CAST(count(*) AS BIGINT) AS n, max(bet) AS max_bet,
       quantile_cont(CAST(bet AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(bet AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(bet AS DOUBLE), 0.95) AS p95
FROM s WHERE bet > 0 AND level IS NOT NULL GROUP BY level
