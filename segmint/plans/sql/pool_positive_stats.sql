-- Smallest and mean positive medal amount and largest amount per tier and figure.
WITH l AS (
    SELECT tier, unnest([9, 10, 11, 12, 13, 14, 15, 16]) AS item_id,
           unnest([item_9, item_10, item_11, item_12, item_13, item_14, item_15, item_16]) AS amount
    FROM chest_pool
)
SELECT tier, CAST(item_id AS INTEGER) AS item_id, min(amount) FILTER (WHERE amount > 0) AS min_positive,
       avg(amount) FILTER (WHERE amount > 0) AS mean_positive, max(amount) AS max_amount
FROM l GROUP BY tier, item_id
