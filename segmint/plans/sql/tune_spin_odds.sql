-- uses: segment_users
-- Payout of spin tokens per segment, and the smallest factor on the hit rates that keeps it within 0.5 % of the wager.
WITH s AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, level, bet FROM spins
    WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06' AND bet > 0
), lv AS (
    SELECT DISTINCT ON (level) level, multiplier FROM levels WHERE platform = 1 AND group_id = 1
), r AS (
    SELECT s.*, coalesce(su.segment, 1) AS segment,
           CAST(s.bet AS DOUBLE) / nullif(CASE WHEN s.level BETWEEN 1 AND 24 THEN CAST(800 AS DOUBLE) * lv.multiplier / 2.0
                                               ELSE CAST(800 AS DOUBLE) * lv.multiplier END, 0) AS bet_ratio,
           CAST(('0x' || substr(md5('42|hit|' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS hit,
           CAST(('0x' || substr(md5('42|tier|' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS x,
           CAST(('0x' || substr(md5('42|token|' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS y
    FROM s LEFT JOIN lv ON lv.level = s.level LEFT JOIN segment_users su ON su.user_id = s.user_id
), m AS (
    SELECT r.*, o.hit_rate,
           CASE WHEN x < silver THEN 'silver' WHEN x < silver + gold THEN 'gold'
                WHEN x < silver + gold + platinum THEN 'platinum' WHEN x <= silver + gold + platinum + diamond THEN 'diamond'
                ELSE 'unknown' END AS tier,
           row_number() OVER (PARTITION BY r.event_id ORDER BY o.ratio_lo DESC) AS pick
    FROM r JOIN reward_odds o
      ON o.trigger = 'spin' AND r.segment BETWEEN o.segment_lo AND o.segment_hi
     AND r.bet_ratio BETWEEN o.ratio_lo AND o.ratio_hi
), t AS (
    SELECT DISTINCT ON (segment, tier) segment, tier, token_probability, tokens FROM token_settings
), g AS (
    SELECT m.segment, t.tokens, m.hit * m.hit_rate AS needed, m.hit < 1.0 / m.hit_rate AS wins
    FROM m JOIN t ON t.segment = m.segment AND t.tier = m.tier
    WHERE m.pick = 1 AND m.hit_rate > 0 AND m.y < t.token_probability
), w AS (
    SELECT r.segment, sum(r.bet) AS wager, any_value(v.worth) AS worth
    FROM r LEFT JOIN (SELECT segment, max(ev_1) / nullif(max(bet_1), 0) AS worth FROM token_settings GROUP BY segment) v
      ON v.segment = r.segment
    GROUP BY r.segment
), c AS (
    SELECT g.segment, g.needed, sum(g.tokens) OVER (PARTITION BY g.segment ORDER BY g.needed) AS total FROM g
), f AS (
    SELECT c.segment, min(c.needed) AS needed FROM c JOIN w ON w.segment = c.segment
    WHERE c.total * w.worth / w.wager > 0.005 GROUP BY c.segment
), n AS (
    SELECT segment, sum(tokens) AS tokens FROM g WHERE wins GROUP BY segment
)
SELECT CAST(w.segment AS INTEGER) AS segment, CAST(w.wager AS BIGINT) AS wager,
       coalesce(n.tokens * w.worth, 0) / w.wager AS payout_now, 1.0 / nullif(f.needed, 0) AS hit_factor
FROM w LEFT JOIN n ON n.segment = w.segment LEFT JOIN f ON f.segment = w.segment
