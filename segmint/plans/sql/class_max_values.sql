-- Prizes of one rarity class set to the class's highest value across a segment's reels.
WITH c AS (
    SELECT *, CASE WHEN contains(label, 'Common') THEN 'Common' WHEN contains(label, 'Rare') THEN 'Rare'
                   WHEN contains(label, 'Epic') THEN 'Epic' END AS cls
    FROM reel_prizes
)
SELECT segment, reel, position, label,
       CASE WHEN cls IS NULL THEN value ELSE max(value) OVER (PARTITION BY segment, cls) END AS value
FROM c
