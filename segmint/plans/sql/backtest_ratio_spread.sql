-- uses: backtest_segments
-- Spread of players' median bet ratio by segment.
SELECT segment, CAST(count(*) AS BIGINT) AS players,
       quantile_cont(median_ratio, 0.05) AS p05, quantile_cont(median_ratio, 0.10) AS p10,
       quantile_cont(median_ratio, 0.90) AS p90, quantile_cont(median_ratio, 0.95) AS p95,
       max(median_ratio) AS max_ratio
FROM backtest_segments GROUP BY segment
