-- uses: segment_users
-- Tiers of each user's first two bonus collections or mini-games per promotion day.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, ts, day, level FROM play_events
    WHERE kind IN ('collect_bonus', 'minigame') AND day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
), c AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY ts, event_id) AS rn FROM e
), k AS (
    SELECT c.*, coalesce(s.segment, 1) AS segment,
           CAST(('0x' || substr(md5('42|tier|' || CAST(c.event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS x
    FROM c LEFT JOIN segment_users s ON s.user_id = c.user_id WHERE rn <= 2
), o AS (
    SELECT segment_lo, min((silver, gold, platinum, diamond)) AS t FROM reward_odds
    WHERE trigger = 'collect_or_wheel' GROUP BY segment_lo
)
SELECT event_id, user_id, ts, day, level, CAST(segment AS INTEGER) AS segment,
       CASE WHEN x < t[1] THEN 'silver' WHEN x < t[1] + t[2] THEN 'gold'
            WHEN x < t[1] + t[2] + t[3] THEN 'platinum' WHEN x <= t[1] + t[2] + t[3] + t[4] THEN 'diamond'
            ELSE 'unknown' END AS tier
FROM k LEFT JOIN o ON o.segment_lo = k.segment
