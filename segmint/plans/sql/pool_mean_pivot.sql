-- Mean medals per figure in each chest tier.
SELECT tier, avg(item_9) AS mean_9, avg(item_10) AS mean_10, avg(item_11) AS mean_11, avg(item_12) AS mean_12,
       avg(item_13) AS mean_13, avg(item_14) AS mean_14, avg(item_15) AS mean_15, avg(item_16) AS mean_16
FROM chest_pool GROUP BY tier
