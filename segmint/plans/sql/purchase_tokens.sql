-- uses: segment_users
-- Tokens and coins of each successful promotion purchase.
WITH p AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, day, level, amount, offer_coins FROM purchases
    WHERE status = 1 AND day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
), lv AS (
    SELECT DISTINCT ON (level) level, multiplier FROM levels WHERE platform = 1 AND group_id = 1
)
SELECT p.event_id, p.user_id, p.day, CAST(coalesce(s.segment, 1) AS INTEGER) AS segment,
       CAST(round(p.amount) AS INTEGER) AS price, o.tokens, CAST(p.offer_coins AS DOUBLE) * lv.multiplier AS coins
FROM p
LEFT JOIN offers o ON o.price = CAST(round(p.amount) AS INTEGER)
LEFT JOIN lv ON lv.level = p.level
LEFT JOIN segment_users s ON s.user_id = p.user_id
