-- uses: spin_rewards
-- Tokens granted to winning spins by segment and tier.
WITH t AS (
    SELECT DISTINCT ON (segment, tier) segment, tier, token_probability, tokens FROM token_settings
)
SELECT r.event_id, r.user_id, r.day, r.segment, r.tier, t.tokens
FROM spin_rewards r JOIN t ON t.segment = r.segment AND t.tier = r.tier
WHERE CAST(('0x' || substr(md5('42|token|' || CAST(r.event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0
      < t.token_probability
