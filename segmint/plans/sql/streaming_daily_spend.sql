-- Daily successful purchase totals per user, repeated events once.
SELECT user_id, day, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(count(*) AS BIGINT) AS purchases
FROM (SELECT DISTINCT ON (event_id) user_id, day, amount FROM purchases WHERE status = 1)
GROUP BY user_id, day
