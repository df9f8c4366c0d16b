-- uses: spin_rewards
-- Each user's spins split where more than 30 minutes pass between two of them.
WITH s AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, ts, bet FROM spins
), o AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM s
), n AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS no FROM o
)
SELECT n.user_id, min(n.ts) AS session_start, max(n.ts) AS session_end, count(*) AS spins,
       CAST(sum(n.bet) AS BIGINT) AS wager, count(r.event_id) AS rewards
FROM n LEFT JOIN spin_rewards r ON r.event_id = n.event_id
GROUP BY n.user_id, n.no
