-- Chests per tier and pattern of positive figures per rarity.
SELECT tier,
       CAST((item_9 > 0)::INT + (item_10 > 0)::INT + (item_11 > 0)::INT AS INTEGER) AS common_n,
       CAST((item_12 > 0)::INT + (item_13 > 0)::INT + (item_14 > 0)::INT AS INTEGER) AS rare_n,
       CAST((item_15 > 0)::INT + (item_16 > 0)::INT AS INTEGER) AS epic_n,
       CAST(count(*) AS BIGINT) AS chests
FROM chest_pool GROUP BY ALL
