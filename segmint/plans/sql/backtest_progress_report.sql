-- uses: backtest_segments
-- Median progress and play share by segment for players who spent over 10.
SELECT segment, CAST(count(*) AS BIGINT) AS players, quantile_cont(progress, 0.5) AS median_progress,
       quantile_cont(play_share, 0.5) AS median_play_share
FROM backtest_segments WHERE amount > 10 GROUP BY segment
