-- uses: bet_ratios
-- Deciles of the promotion spin bet ratio.
WITH q AS (
    SELECT quantile_cont(bet_ratio, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS v
    FROM bet_ratios WHERE bet_ratio IS NOT NULL
)
SELECT CAST(i - 1 AS DOUBLE) / 10 AS q, v[i] AS value FROM q, range(1, 12) AS t(i) WHERE v IS NOT NULL
