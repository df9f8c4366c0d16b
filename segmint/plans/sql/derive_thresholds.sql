-- Medal unit per segment and rarity.
WITH m AS (
    SELECT ceil(avg(common_total)) AS mc, ceil(avg(rare_total)) AS mr, ceil(avg(epic_total)) AS me
    FROM chest_pool WHERE tier = 'platinum'
), s AS (
    SELECT segment, arg_min(effort_platinum, rule_order) AS ep FROM segment_rules GROUP BY segment
)
SELECT CAST(segment AS INTEGER) AS segment, 'common' AS rarity,
       CAST(ceil(CAST(0.85 AS DOUBLE) * ep * mc / 3.0) AS BIGINT) AS unit FROM s, m WHERE mc IS NOT NULL
UNION ALL
SELECT CAST(segment AS INTEGER), 'rare', CAST(ceil(CAST(1.0 AS DOUBLE) * ep * mr / 3.0) AS BIGINT) FROM s, m WHERE mr IS NOT NULL
UNION ALL
SELECT CAST(segment AS INTEGER), 'epic', CAST(ceil(CAST(1.15 AS DOUBLE) * ep * me / 2.0) AS BIGINT) FROM s, m WHERE me IS NOT NULL
