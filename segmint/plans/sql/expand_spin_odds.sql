-- Spin odds bands spread to one row per segment.
SELECT CAST(g.segment AS INTEGER) AS segment, ratio_lo, ratio_hi, hit_rate, silver, gold, platinum, diamond
FROM reward_odds r, LATERAL generate_series(r.segment_lo, r.segment_hi) AS g(segment)
WHERE r.trigger = 'spin' AND r.segment_lo <= r.segment_hi
