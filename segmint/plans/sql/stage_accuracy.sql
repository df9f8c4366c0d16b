-- uses: progression, segment_users
-- Users by figure, final modelled stage and highest recorded rank.
WITH k AS (
    SELECT user_id, item_id, max(rank) AS rank FROM play_events
    WHERE kind = 'rank_up' AND action = 5 AND promo_id = 311 AND item_id BETWEEN 9 AND 16 AND rank IS NOT NULL GROUP BY ALL
), u AS (
    SELECT user_id FROM progression UNION SELECT user_id FROM k
), p AS (
    SELECT user_id, item_id, stage, row_number() OVER (PARTITION BY user_id, item_id ORDER BY day DESC) AS pick FROM progression
)
SELECT CAST(coalesce(s.segment, 1) AS INTEGER) AS segment, CAST(i.item_id AS INTEGER) AS item_id,
       CAST(CASE WHEN p.user_id IS NULL THEN 0 ELSE p.stage END AS INTEGER) AS modelled_stage,
       CAST(coalesce(k.rank, 0) AS INTEGER) AS recorded_rank, count(*) AS users
FROM u CROSS JOIN (SELECT unnest(range(9, 17)) AS item_id) i
LEFT JOIN p ON p.user_id = u.user_id AND p.item_id = i.item_id AND p.pick = 1
LEFT JOIN k ON k.user_id = u.user_id AND k.item_id = i.item_id
LEFT JOIN segment_users s ON s.user_id = u.user_id
GROUP BY ALL
