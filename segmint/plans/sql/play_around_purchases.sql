-- The buyer's spins in the 24 hours before and after each successful promotion purchase.
WITH p AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, ts, amount FROM purchases
    WHERE status = 1 AND day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
), s AS (
    SELECT DISTINCT ON (event_id) event_id AS spin, user_id, ts AS spun, bet FROM spins
)
SELECT p.event_id, p.user_id, p.ts, p.amount,
       count(spin) FILTER (WHERE spun < p.ts) AS spins_before,
       CAST(coalesce(sum(bet) FILTER (WHERE spun < p.ts), 0) AS BIGINT) AS wager_before,
       count(spin) FILTER (WHERE spun >= p.ts) AS spins_after,
       CAST(coalesce(sum(bet) FILTER (WHERE spun >= p.ts), 0) AS BIGINT) AS wager_after
FROM p LEFT JOIN s ON s.user_id = p.user_id AND spun >= p.ts - INTERVAL 24 HOUR AND spun < p.ts + INTERVAL 24 HOUR
GROUP BY ALL
