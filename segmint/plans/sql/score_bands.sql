-- The 40 bet-ratio score bands of every segment of the rules.
WITH e AS (
    SELECT CAST(k + 20 AS INTEGER) AS band,
           CASE WHEN k >= 0 THEN pow(3.0, k) / pow(2.0, k) ELSE pow(2.0, -k) / pow(3.0, -k) END AS lo
    FROM range(-18, 21) AS t(k)
    UNION ALL SELECT 1, 0.0
), b AS (
    SELECT band, lo, lead(lo, 1, 1e9) OVER (ORDER BY band) AS hi FROM e
)
SELECT CAST(s.segment AS INTEGER) AS segment, band, lo, hi,
       CASE WHEN band = 40 THEN 2 * lo ELSE (lo + hi) / 2 END AS score
FROM (SELECT DISTINCT segment FROM segment_rules WHERE segment IS NOT NULL) s, b
