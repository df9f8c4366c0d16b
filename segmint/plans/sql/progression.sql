-- uses: cumulative_medals, segment_users, derive_thresholds
-- Stage per user, figure and reward day from the running total and the segment's unit.
WITH j AS (
    SELECT c.user_id, c.item_id, c.day, coalesce(s.segment, 1) AS segment, c.total,
           CASE WHEN c.item_id <= 11 THEN 'common' WHEN c.item_id <= 14 THEN 'rare' ELSE 'epic' END AS rarity
    FROM cumulative_medals c LEFT JOIN segment_users s ON s.user_id = c.user_id
)
SELECT j.user_id, j.item_id, j.day, CAST(j.segment AS INTEGER) AS segment, j.total,
       CAST(CASE WHEN j.total IS NULL OR t.unit IS NULL THEN NULL
                 WHEN j.total < 0.125 * t.unit THEN 0 WHEN j.total < 0.25 * t.unit THEN 1
                 WHEN j.total < 0.5 * t.unit THEN 2 WHEN j.total < 0.75 * t.unit THEN 3
                 WHEN j.total < 1.0 * t.unit THEN 4 ELSE 5 END AS INTEGER) AS stage
FROM j LEFT JOIN derive_thresholds t ON t.segment = j.segment AND t.rarity = j.rarity
