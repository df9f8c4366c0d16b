-- uses: bonus_rewards, level_rewards, spin_rewards, purchase_rewards, segment_users
-- All promotion rewards in time order with a cyclic chest slot and the chest's contents.
WITH u AS (
    SELECT 'collect_or_wheel' AS source, event_id, 1 AS copy, user_id, ts, day, level, segment, tier FROM bonus_rewards
    UNION ALL SELECT 'level_up', event_id, 1, user_id, ts, day, level, segment, tier FROM level_rewards
    UNION ALL SELECT 'spin', event_id, 1, user_id, ts, day, level, segment, tier FROM spin_rewards
    UNION ALL SELECT 'deposit', p.event_id, p.copy, p.user_id, p.ts, p.day, p.level, coalesce(s.segment, 1), p.tier
              FROM purchase_rewards p LEFT JOIN segment_users s ON s.user_id = p.user_id
), n AS (
    SELECT *, CAST(row_number() OVER (ORDER BY ts, source, event_id, copy) % 250 + 1 AS INTEGER) AS slot FROM u
), pool AS (
    SELECT DISTINCT ON (tier, slot) * FROM chest_pool
)
SELECT n.source, n.event_id, CAST(n.copy AS INTEGER) AS copy, n.user_id, n.ts, n.day, n.level,
       CAST(n.segment AS INTEGER) AS segment, n.tier, n.slot,
       c.item_9, c.item_10, c.item_11, c.item_12, c.item_13, c.item_14, c.item_15, c.item_16,
       c.common_total, c.rare_total, c.epic_total
FROM n LEFT JOIN pool c ON c.tier = n.tier AND c.slot = n.slot
