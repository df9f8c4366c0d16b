-- uses: backtest_segments
-- Median play share by level bucket for players who spent over 10.
SELECT level_bucket, CAST(count(*) AS BIGINT) AS players, quantile_cont(play_share, 0.5) AS median_play_share
FROM backtest_segments WHERE amount > 10 GROUP BY level_bucket
