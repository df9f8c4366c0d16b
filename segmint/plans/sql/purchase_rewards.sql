-- One reward row per chest of the bundle bought with each successful promotion purchase.
WITH p AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, ts, day, level, amount FROM purchases
    WHERE status = 1 AND day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
), j AS (
    SELECT p.*, CAST(round(p.amount) AS INTEGER) AS price, o.bundle_code AS c
    FROM p LEFT JOIN offers o ON o.price = CAST(round(p.amount) AS INTEGER)
), n AS (
    SELECT j.*,
           CASE WHEN c IS NOT NULL AND regexp_full_match(substr(c, 1, length(c) - 1), '[0-9]+')
                THEN TRY_CAST(substr(c, 1, length(c) - 1) AS INTEGER) END AS n,
           CASE right(c, 1) WHEN 'G' THEN 'gold' WHEN 'P' THEN 'platinum' WHEN 'D' THEN 'diamond' ELSE 'unknown' END AS t
    FROM j
)
SELECT event_id, CAST(g.copy AS INTEGER) AS copy, user_id, ts, day, level, price, t AS tier
FROM n, LATERAL generate_series(1, n.n) AS g(copy) WHERE n.n >= 1
UNION ALL
SELECT event_id, 1, user_id, ts, day, level, price, NULL FROM n WHERE n.n IS NULL
