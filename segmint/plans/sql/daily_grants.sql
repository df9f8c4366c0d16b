-- uses: reward_ledger
-- Rewards, sources, tiers, medals and level range per user and day.
SELECT user_id, day, CAST(count(*) AS BIGINT) AS rewards,
       CAST(count(*) FILTER (WHERE source = 'collect_or_wheel') AS BIGINT) AS bonus_num,
       CAST(count(*) FILTER (WHERE source = 'level_up') AS BIGINT) AS level_up_num,
       CAST(count(*) FILTER (WHERE source = 'spin') AS BIGINT) AS spin_num,
       CAST(count(*) FILTER (WHERE source = 'deposit') AS BIGINT) AS deposit_num,
       CAST(count(*) FILTER (WHERE tier = 'silver') AS BIGINT) AS silver_num,
       CAST(count(*) FILTER (WHERE tier = 'gold') AS BIGINT) AS gold_num,
       CAST(count(*) FILTER (WHERE tier = 'platinum') AS BIGINT) AS platinum_num,
       CAST(count(*) FILTER (WHERE tier = 'diamond') AS BIGINT) AS diamond_num,
       CAST(sum(coalesce(item_9, 0)) AS BIGINT) AS medals_9, CAST(sum(coalesce(item_10, 0)) AS BIGINT) AS medals_10,
       CAST(sum(coalesce(item_11, 0)) AS BIGINT) AS medals_11, CAST(sum(coalesce(item_12, 0)) AS BIGINT) AS medals_12,
       CAST(sum(coalesce(item_13, 0)) AS BIGINT) AS medals_13, CAST(sum(coalesce(item_14, 0)) AS BIGINT) AS medals_14,
       CAST(sum(coalesce(item_15, 0)) AS BIGINT) AS medals_15, CAST(sum(coalesce(item_16, 0)) AS BIGINT) AS medals_16,
       CAST(min(CASE WHEN source = 'level_up' THEN level - 1 ELSE level END) AS INTEGER) AS min_level,
       CAST(max(CASE WHEN source = 'level_up' THEN level - 1 ELSE level END) AS INTEGER) AS max_level
FROM reward_ledger GROUP BY user_id, day
