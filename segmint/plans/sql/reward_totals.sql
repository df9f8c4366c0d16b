-- uses: reward_ledger
-- Medals by rarity and distinct users per segment, source, tier and day.
SELECT segment, source, tier, day,
       CAST(sum(coalesce(common_total, 0)) AS BIGINT) AS common, CAST(sum(coalesce(rare_total, 0)) AS BIGINT) AS rare,
       CAST(sum(coalesce(epic_total, 0)) AS BIGINT) AS epic, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM reward_ledger GROUP BY segment, source, tier, day
