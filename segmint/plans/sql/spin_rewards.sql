-- uses: segment_users
-- Winning promotion spins with their tier, from odds by segment and bet ratio.
WITH s AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, ts, day, level, bet FROM spins
    WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06' AND bet > 0
), lv AS (
    SELECT DISTINCT ON (level) level, multiplier FROM levels WHERE platform = 1 AND group_id = 1
), r AS (
    SELECT s.*, coalesce(su.segment, 1) AS segment,
           CAST(s.bet AS DOUBLE) / nullif(CASE WHEN s.level BETWEEN 1 AND 24 THEN CAST(800 AS DOUBLE) * lv.multiplier / 2.0
                                               ELSE CAST(800 AS DOUBLE) * lv.multiplier END, 0) AS bet_ratio
    FROM s LEFT JOIN lv ON lv.level = s.level LEFT JOIN segment_users su ON su.user_id = s.user_id
), m AS (
    SELECT r.*, o.hit_rate, o.silver, o.gold, o.platinum, o.diamond,
           row_number() OVER (PARTITION BY r.event_id ORDER BY o.ratio_lo DESC) AS pick
    FROM r JOIN reward_odds o
      ON o.trigger = 'spin' AND r.segment BETWEEN o.segment_lo AND o.segment_hi
     AND r.bet_ratio BETWEEN o.ratio_lo AND o.ratio_hi
), h AS (
    SELECT *, CAST(('0x' || substr(md5('42|tier|' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS x
    FROM m
    WHERE pick = 1
      AND CAST(('0x' || substr(md5('42|hit|' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0
          < 1.0 / nullif(hit_rate, 0)
)
SELECT event_id, user_id, ts, day, level, CAST(segment AS INTEGER) AS segment,
       CASE WHEN x < silver THEN 'silver' WHEN x < silver + gold THEN 'gold'
            WHEN x < silver + gold + platinum THEN 'platinum' WHEN x <= silver + gold + platinum + diamond THEN 'diamond'
            ELSE 'unknown' END AS tier,
       bet_ratio
FROM h
