-- uses: peak_window
-- Play of each payer inside the payer's peak window, scored by bet-ratio band.
WITH g AS (
    SELECT user_id, day, level, CAST(bet_total AS DOUBLE) / CAST(bet_count AS DOUBLE) AS avg_bet,
           sum(bet_count) AS bet_count, sum(bet_total) AS bet_total
    FROM (SELECT DISTINCT * FROM spin_totals WHERE day BETWEEN DATE '2024-09-01' AND DATE '2025-08-31')
    GROUP BY user_id, day, level, CAST(bet_total AS DOUBLE) / CAST(bet_count AS DOUBLE)
), inside AS (
    SELECT g.* FROM g JOIN peak_window w ON w.user_id = g.user_id AND g.day BETWEEN w.window_start AND w.window_end
), lv AS (
    SELECT DISTINCT ON (level) level, multiplier FROM levels WHERE platform = 1 AND group_id = 1
), e AS (
    SELECT CAST(k + 20 AS INTEGER) AS band,
           CASE WHEN k >= 0 THEN pow(3.0, k) / pow(2.0, k) ELSE pow(2.0, -k) / pow(3.0, -k) END AS lo
    FROM range(-18, 21) AS t(k)
    UNION ALL SELECT 1, 0.0
), bands AS (
    SELECT lo, hi, CASE WHEN band = 40 THEN 2 * lo ELSE (lo + hi) / 2 END AS score
    FROM (SELECT band, lo, lead(lo, 1, 1e9) OVER (ORDER BY band) AS hi FROM e)
), rated AS (
    SELECT i.*, i.avg_bet / nullif(CASE WHEN i.level BETWEEN 1 AND 24 THEN CAST(800 AS DOUBLE) * lv.multiplier / 2.0
                                        ELSE CAST(800 AS DOUBLE) * lv.multiplier END, 0) AS ratio
    FROM inside i LEFT JOIN lv ON lv.level = i.level
), scored AS (
    SELECT r.*, b.score FROM rated r LEFT JOIN bands b ON r.ratio >= b.lo AND r.ratio < b.hi
), ok AS (
    SELECT user_id, ratio, CAST(bet_count AS DOUBLE) AS w FROM scored WHERE ratio IS NOT NULL AND bet_count > 0
), pos AS (
    SELECT user_id, ratio,
           (sum(w) OVER (PARTITION BY user_id ORDER BY ratio, w ROWS UNBOUNDED PRECEDING) - w / 2.0)
             / sum(w) OVER (PARTITION BY user_id) AS p,
           row_number() OVER (PARTITION BY user_id ORDER BY ratio, w) AS i
    FROM ok
), med AS (
    SELECT user_id,
           CASE WHEN max(CASE WHEN p <= 0.5 THEN i END) IS NULL THEN arg_min(ratio, i)
                WHEN max(CASE WHEN p > 0.5 THEN i END) IS NULL THEN arg_max(ratio, i)
           END AS clamp,
           max(CASE WHEN p <= 0.5 THEN i END) AS lo_i
    FROM pos GROUP BY user_id
), median AS (
    SELECT m.user_id,
           coalesce(m.clamp, a.ratio + (0.5 - a.p) / (b.p - a.p) * (b.ratio - a.ratio)) AS median_ratio
    FROM med m
    LEFT JOIN pos a ON a.user_id = m.user_id AND a.i = m.lo_i
    LEFT JOIN pos b ON b.user_id = m.user_id AND b.i = m.lo_i + 1
), per AS (
    SELECT user_id, sum(bet_count) AS bet_count, sum(bet_total) AS wager,
           coalesce(sum(bet_count * ratio), 0) AS ratio_sum, coalesce(sum(bet_count * score), 0) AS play_score,
           sum(CASE WHEN score IS NULL THEN bet_count ELSE 0 END) AS unmatched_bets
    FROM scored GROUP BY user_id
)
SELECT w.user_id, CAST(coalesce(per.bet_count, 0) AS BIGINT) AS bet_count,
       CAST(coalesce(per.wager, 0) AS BIGINT) AS wager,
       CAST(coalesce(per.ratio_sum, 0) AS DOUBLE) AS ratio_sum,
       CAST(coalesce(per.play_score, 0) AS DOUBLE) AS play_score,
       CAST(coalesce(per.play_score, 0) AS DOUBLE) * w.decay AS decayed_play_score,
       median.median_ratio,
       CAST(coalesce(per.unmatched_bets, 0) AS BIGINT) AS unmatched_bets
FROM peak_window w LEFT JOIN per ON per.user_id = w.user_id LEFT JOIN median ON median.user_id = w.user_id
