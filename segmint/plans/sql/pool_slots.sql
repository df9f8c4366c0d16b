-- uses: bonus_rewards
-- Cyclic chest slot of every bonus reward in time order.
SELECT event_id, CAST(row_number() OVER (ORDER BY ts, event_id) % 250 + 1 AS INTEGER) AS slot FROM bonus_rewards
