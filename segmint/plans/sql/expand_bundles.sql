-- One row per chest of each offer's bundle code.
WITH o AS (
    SELECT price, bundle_code AS c FROM offers
    WHERE bundle_code IS NOT NULL AND regexp_full_match(substr(bundle_code, 1, length(bundle_code) - 1), '[0-9]+')
), x AS (
    SELECT price, TRY_CAST(substr(c, 1, length(c) - 1) AS INTEGER) AS n,
           CASE right(c, 1) WHEN 'G' THEN 'gold' WHEN 'P' THEN 'platinum' WHEN 'D' THEN 'diamond' ELSE 'unknown' END AS tier
    FROM o
)
SELECT price, CAST(g.copy AS INTEGER) AS copy, tier
FROM x, LATERAL generate_series(1, x.n) AS g(copy)
WHERE x.n >= 1
