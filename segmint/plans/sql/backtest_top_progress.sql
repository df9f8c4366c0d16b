-- uses: backtest_segments
-- Upper progress quantiles per segment.
WITH q AS (
    SELECT segment, quantile_cont(progress, [0.80, 0.81, 0.82, 0.83, 0.84, 0.85, 0.86, 0.87, 0.88, 0.89, 0.90,
                                             0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99, 1.00]) AS v
    FROM backtest_segments WHERE progress IS NOT NULL GROUP BY segment
)
SELECT segment, round(0.79 + CAST(i AS DOUBLE) * 0.01, 2) AS q, v[i] AS progress FROM q, range(1, 22) AS t(i)
