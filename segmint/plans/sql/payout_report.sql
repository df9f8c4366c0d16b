-- uses: active_wagers, spin_tokens, segment_users
-- Spread by segment of spin-token value relative to wager for active players.
WITH t AS (
    SELECT user_id, sum(tokens) AS tokens FROM spin_tokens GROUP BY user_id HAVING sum(tokens) > 0
), v AS (
    SELECT segment, any_value(bet_1) AS bet_1, any_value(ev_1) AS ev_1 FROM token_settings GROUP BY segment
), p AS (
    SELECT coalesce(s.segment, 1) AS segment,
           round(v.ev_1 * (CAST(t.tokens AS DOUBLE) / nullif(CAST(v.bet_1 AS DOUBLE), 0)) / nullif(CAST(a.wager AS DOUBLE), 0), 5) AS payout
    FROM t JOIN active_wagers a ON a.user_id = t.user_id
    LEFT JOIN segment_users s ON s.user_id = t.user_id
    LEFT JOIN v ON v.segment = coalesce(s.segment, 1)
)
SELECT CAST(segment AS INTEGER) AS segment, CAST(count(*) AS BIGINT) AS users,
       quantile_cont(payout, 0.05) AS p05, quantile_cont(payout, 0.5) AS p50,
       quantile_cont(payout, 0.95) AS p95, quantile_cont(payout, 0.99) AS p99
FROM p GROUP BY segment
