-- Every spin row labelled valid or with the first reason it fails.
WITH lv AS (
    SELECT DISTINCT level FROM levels WHERE platform = 1 AND group_id = 1
), r AS (
    SELECT s.event_id, s.level, s.bet, lv.level IS NOT NULL AS known,
           row_number() OVER (PARTITION BY s.event_id ORDER BY s.loaded_at) AS rn
    FROM spins s LEFT JOIN lv ON lv.level = s.level
), x AS (
    SELECT event_id,
           CASE WHEN level IS NULL THEN 'null_level' WHEN bet < 0 THEN 'negative_bet'
                WHEN NOT known THEN 'unknown_level' WHEN rn > 1 THEN 'repeat' END AS reason
    FROM r
)
SELECT event_id, reason IS NULL AS valid, reason FROM x
