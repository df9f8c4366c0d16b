-- uses: apply_overrides, segment_population
-- Size, 95th-percentile level multiplier and unassigned count per final segment.
WITH lv AS (
    SELECT DISTINCT ON (level) level, multiplier FROM levels WHERE platform = 1 AND group_id = 1
)
SELECT CAST(coalesce(a.segment, 1) AS INTEGER) AS segment, CAST(count(*) AS BIGINT) AS users,
       quantile_cont(lv.multiplier, 0.95) AS multiplier_p95,
       CAST(count(*) FILTER (WHERE a.segment IS NULL) AS BIGINT) AS unassigned
FROM apply_overrides a
LEFT JOIN segment_population p ON p.user_id = a.user_id
LEFT JOIN lv ON lv.level = p.level
GROUP BY coalesce(a.segment, 1)
