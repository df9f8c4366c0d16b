-- Level-ups whose level is a multiple of the step of the band holding level - 1.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, level FROM play_events WHERE kind = 'level_up'
), s AS (
    SELECT *, CASE WHEN level - 1 BETWEEN 1 AND 99 THEN 5 WHEN level - 1 BETWEEN 100 AND 199 THEN 4
                   WHEN level - 1 BETWEEN 200 AND 299 THEN 3 WHEN level - 1 BETWEEN 300 AND 499 THEN 2
                   WHEN level - 1 >= 500 THEN 1 END AS step
    FROM e WHERE level IS NOT NULL
)
SELECT event_id, user_id, level FROM s WHERE step IS NOT NULL AND level % step = 0
