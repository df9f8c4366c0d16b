-- uses: segment_users
-- Per promotion player: play, purchases, segment target and progress against it.
WITH g AS (
    SELECT user_id, level, CAST(bet_total AS DOUBLE) / CAST(bet_count AS DOUBLE) AS avg_bet, sum(bet_count) AS bet_count
    FROM (SELECT DISTINCT * FROM spin_totals
          WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06' AND bet_total > 0)
    GROUP BY user_id, level, CAST(bet_total AS DOUBLE) / CAST(bet_count AS DOUBLE)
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
    SELECT g.*, g.avg_bet / nullif(CASE WHEN g.level BETWEEN 1 AND 24 THEN CAST(800 AS DOUBLE) * lv.multiplier / 2.0
                                        ELSE CAST(800 AS DOUBLE) * lv.multiplier END, 0) AS ratio
    FROM g LEFT JOIN lv ON lv.level = g.level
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
                WHEN max(CASE WHEN p > 0.5 THEN i END) IS NULL THEN arg_max(ratio, i) END AS clamp,
           max(CASE WHEN p <= 0.5 THEN i END) AS lo_i
    FROM pos GROUP BY user_id
), median AS (
    SELECT m.user_id, coalesce(m.clamp, a.ratio + (0.5 - a.p) / (b.p - a.p) * (b.ratio - a.ratio)) AS median_ratio
    FROM med m
    LEFT JOIN pos a ON a.user_id = m.user_id AND a.i = m.lo_i
    LEFT JOIN pos b ON b.user_id = m.user_id AND b.i = m.lo_i + 1
), play AS (
    SELECT user_id, sum(bet_count) AS bet_count, sum(bet_count * avg_bet) AS wager,
           CAST(floor(quantile_cont(level, 0.5)) AS INTEGER) AS median_level,
           coalesce(sum(bet_count * score), 0) AS play_score
    FROM scored GROUP BY user_id
), paid AS (
    SELECT DISTINCT ON (event_id) user_id, amount, balance_before, balance_after FROM purchases
    WHERE status = 1 AND day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
), pur AS (
    SELECT p.user_id, sum(p.amount) AS amount,
           CAST(0.12 AS DOUBLE) * CAST(sum(coalesce(o.coins, 0)) AS DOUBLE) AS purchase_score,
           sum(p.balance_after - p.balance_before) AS coin_change
    FROM paid p LEFT JOIN offers o ON o.price = CAST(ceil(p.amount) AS INTEGER) GROUP BY p.user_id
), settings AS (
    SELECT segment, arg_min(base_effort * (1 + uplift_buffer + extra_buffer), rule_order) AS target
    FROM segment_rules GROUP BY segment
), j AS (
    SELECT pl.user_id, pl.bet_count, pl.wager, pl.median_level, CAST(pl.play_score AS DOUBLE) AS play_score,
           median.median_ratio, coalesce(su.segment, 1) AS segment,
           CAST(coalesce(pur.amount, 0) AS DECIMAL(28,2)) AS amount,
           coalesce(pur.purchase_score, 0.0) AS purchase_score,
           CAST(coalesce(pur.coin_change, 0) AS BIGINT) AS coin_change
    FROM play pl
    LEFT JOIN median ON median.user_id = pl.user_id
    LEFT JOIN pur ON pur.user_id = pl.user_id
    LEFT JOIN segment_users su ON su.user_id = pl.user_id
)
SELECT j.user_id, CAST(j.segment AS INTEGER) AS segment, CAST(j.bet_count AS BIGINT) AS bet_count,
       CAST(j.wager AS DOUBLE) AS wager, j.median_level,
       CAST(j.median_level - j.median_level % 50 AS INTEGER) AS level_bucket,
       j.median_ratio, j.play_score, j.amount, j.purchase_score, j.coin_change,
       j.purchase_score + j.play_score AS total, s.target,
       (j.purchase_score + j.play_score) / nullif(s.target, 0) AS progress,
       CASE WHEN j.purchase_score + j.play_score <> 0 THEN j.play_score / (j.purchase_score + j.play_score) END AS play_share
FROM j LEFT JOIN settings s ON s.segment = j.segment
