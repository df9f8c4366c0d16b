-- uses: rankup_token_table
-- Starter tokens against one reel-1 play, and the token cap against the largest spin grant.
WITH v AS (
    SELECT segment, any_value(bet_1) AS bet_1, any_value(bet_3) AS bet_3, max(tokens) AS top FROM token_settings GROUP BY segment
), s AS (
    SELECT segment, sum(tokens) AS starter FROM rankup_token_table WHERE rank = 1 AND item_id IN (9, 10, 12) GROUP BY segment
)
SELECT CAST(v.segment AS INTEGER) AS segment, 'tutorial_tokens' AS "check", CAST(s.starter AS DOUBLE) AS value,
       CAST(v.bet_1 AS DOUBLE) AS "limit", CAST(s.starter AS DOUBLE) >= CAST(v.bet_1 AS DOUBLE) AS passed
FROM v LEFT JOIN s ON s.segment = v.segment
UNION ALL
SELECT CAST(segment AS INTEGER), 'max_cap', CAST(top AS DOUBLE), 10.0 * CAST(bet_3 AS DOUBLE), 10.0 * CAST(bet_3 AS DOUBLE) > CAST(top AS DOUBLE)
FROM v
