-- Expected prize value of each segment's reel.
SELECT segment, reel, sum(value * probability) AS ev FROM reel_prizes GROUP BY segment, reel
