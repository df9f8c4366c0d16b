-- uses: bet_histogram
-- Bet-count-weighted median bet ratio per user over the promotion.
WITH lv AS (
    SELECT DISTINCT ON (level) level, multiplier FROM levels WHERE platform = 1 AND group_id = 1
), r AS (
    SELECT h.user_id, h.bet_count,
           h.avg_bet / nullif(CASE WHEN h.level BETWEEN 1 AND 24 THEN CAST(800 AS DOUBLE) * lv.multiplier / 2.0
                                   ELSE CAST(800 AS DOUBLE) * lv.multiplier END, 0) AS ratio
    FROM bet_histogram h LEFT JOIN lv ON lv.level = h.level
), ok AS (
    SELECT user_id, ratio, bet_count, CAST(bet_count AS DOUBLE) AS w FROM r WHERE ratio IS NOT NULL AND bet_count > 0
), pos AS (
    SELECT user_id, ratio,
           (sum(w) OVER (PARTITION BY user_id ORDER BY ratio, w ROWS UNBOUNDED PRECEDING) - w / 2.0)
             / sum(w) OVER (PARTITION BY user_id) AS p,
           row_number() OVER (PARTITION BY user_id ORDER BY ratio, w) AS i
    FROM ok
), med AS (
    SELECT user_id,
           CASE WHEN max(CASE WHEN p <= 0.5 THEN i END) IS NULL THEN arg_min(ratio, i)
                WHEN max(CASE WHEN p > 0.5 THEN i END) IS NULL THEN arg_max(ratio, i) END AS clamp,
           max(CASE WHEN p <= 0.5 THEN i END) AS lo_i
    FROM pos GROUP BY user_id
)
SELECT m.user_id, coalesce(m.clamp, a.ratio + (0.5 - a.p) / (b.p - a.p) * (b.ratio - a.ratio)) AS median_ratio,
       (SELECT CAST(sum(bet_count) AS BIGINT) FROM ok WHERE ok.user_id = m.user_id) AS bet_count
FROM med m
LEFT JOIN pos a ON a.user_id = m.user_id AND a.i = m.lo_i
LEFT JOIN pos b ON b.user_id = m.user_id AND b.i = m.lo_i + 1
