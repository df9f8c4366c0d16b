-- uses: segment_users
-- Tiers of qualifying promotion level-ups.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, ts, day, level FROM play_events
    WHERE kind = 'level_up' AND day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
), q AS (
    SELECT * FROM (
        SELECT *, CASE WHEN level - 1 BETWEEN 1 AND 99 THEN 5 WHEN level - 1 BETWEEN 100 AND 199 THEN 4
                       WHEN level - 1 BETWEEN 200 AND 299 THEN 3 WHEN level - 1 BETWEEN 300 AND 499 THEN 2
                       WHEN level - 1 >= 500 THEN 1 END AS step
        FROM e WHERE level IS NOT NULL
    ) WHERE step IS NOT NULL AND level % step = 0
), k AS (
    SELECT q.*, coalesce(s.segment, 1) AS segment,
           CAST(('0x' || substr(md5('42|tier|' || CAST(q.event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS x
    FROM q LEFT JOIN segment_users s ON s.user_id = q.user_id
), o AS (
    SELECT segment_lo, min((silver, gold, platinum, diamond)) AS t FROM reward_odds
    WHERE trigger = 'level_up' GROUP BY segment_lo
)
SELECT event_id, user_id, ts, day, level, CAST(segment AS INTEGER) AS segment,
       CASE WHEN x < t[1] THEN 'silver' WHEN x < t[1] + t[2] THEN 'gold'
            WHEN x < t[1] + t[2] + t[3] THEN 'platinum' WHEN x <= t[1] + t[2] + t[3] + t[4] THEN 'diamond'
            ELSE 'unknown' END AS tier
FROM k LEFT JOIN o ON o.segment_lo = k.segment
