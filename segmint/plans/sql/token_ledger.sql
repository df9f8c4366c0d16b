-- uses: purchase_tokens, spin_tokens, rankup_tokens
-- All token grants of the promotion.
SELECT 'deposit' AS source, event_id, user_id, day, segment, tokens, price, coins FROM purchase_tokens
UNION ALL SELECT 'spin', event_id, user_id, day, segment, tokens, CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE) FROM spin_tokens
UNION ALL SELECT 'rank_up', event_id, user_id, day, segment, tokens, CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE) FROM rankup_tokens
