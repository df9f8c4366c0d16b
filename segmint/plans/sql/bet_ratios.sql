-- Each promotion spin's bet over its level's baseline bet.
WITH s AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, level, bet
    FROM spins WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
), lv AS (
    SELECT DISTINCT ON (level) level, multiplier FROM levels WHERE platform = 1 AND group_id = 1
), b AS (
    SELECT s.*, CASE WHEN s.level BETWEEN 1 AND 24 THEN CAST(800 AS DOUBLE) * lv.multiplier / 2.0
                     ELSE CAST(800 AS DOUBLE) * lv.multiplier END AS baseline
    FROM s LEFT JOIN lv ON lv.level = s.level
)
SELECT event_id, user_id, level, bet, baseline, CAST(bet AS DOUBLE) / nullif(baseline, 0) AS bet_ratio FROM b
