-- Prize values snapped to round numbers, with each reel's resulting expectation.
WITH steps AS (
    SELECT unnest([1.0, 5.0, 10.0, 50.0, 100.0, 500.0,
                   1e3, 2.5e3, 5e3, 1e4, 2.5e4, 5e4, 1e5, 2.5e5, 5e5, 1e6, 2.5e6, 5e6,
                   1e7, 2.5e7, 5e7, 1e8, 2.5e8, 5e8, 1e9, 2.5e9, 5e9, 1e10]) AS s
), best AS (
    SELECT p.segment, p.reel, p.position,
           max(s) FILTER (WHERE abs(round_even(p.value / s, 0) * s - p.value) / nullif(p.value, 0) < 0.05) AS s
    FROM reel_prizes p, steps GROUP BY p.segment, p.reel, p.position
), snapped AS (
    SELECT p.segment, p.reel, p.position, p.probability,
           CASE WHEN p.value IS NOT NULL THEN greatest(1.0, round_even(p.value / coalesce(b.s, 1.0), 0) * coalesce(b.s, 1.0)) END AS snapped
    FROM reel_prizes p JOIN best b ON b.segment = p.segment AND b.reel = p.reel AND b.position = p.position
)
SELECT segment, reel, position, snapped, sum(snapped * probability) OVER (PARTITION BY segment, reel) AS group_ev FROM snapped
