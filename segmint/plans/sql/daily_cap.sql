-- First two bonus and mini-game events per user and day.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, day, ts FROM play_events
    WHERE kind IN ('collect_bonus', 'minigame')
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY ts, event_id) AS rn FROM e
)
SELECT event_id, user_id, day, CAST(rn AS INTEGER) AS rn FROM r WHERE rn <= 2
