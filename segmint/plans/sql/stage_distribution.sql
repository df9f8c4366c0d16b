-- uses: progression
-- Users per segment, figure and stage on each user's last reward day.
WITH last AS (
    SELECT user_id, item_id, arg_max(segment, day) AS segment, arg_max(stage, day) AS stage
    FROM progression GROUP BY user_id, item_id
)
SELECT segment, item_id, stage, CAST(count(*) AS BIGINT) AS users FROM last GROUP BY segment, item_id, stage
