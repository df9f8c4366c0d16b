-- uses: reward_ledger
-- Rewards and distinct users per segment, source, tier and day.
SELECT segment, source, tier, day, CAST(count(*) AS BIGINT) AS rewards, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM reward_ledger GROUP BY segment, source, tier, day
