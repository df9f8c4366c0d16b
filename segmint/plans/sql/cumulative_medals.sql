-- uses: daily_grants
-- Running medal total per user and figure over the user's reward days.
WITH l AS (
    SELECT user_id, day, unnest([9, 10, 11, 12, 13, 14, 15, 16]) AS item_id,
           unnest([medals_9, medals_10, medals_11, medals_12, medals_13, medals_14, medals_15, medals_16]) AS medals
    FROM daily_grants
)
SELECT user_id, CAST(item_id AS INTEGER) AS item_id, day, medals,
       CAST(sum(medals) OVER (PARTITION BY user_id, item_id ORDER BY day) AS BIGINT) AS total
FROM l
