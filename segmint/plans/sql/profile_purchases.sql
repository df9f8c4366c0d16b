-- Profile of purchase amounts, coins and levels.
SELECT 'amount' AS column_name, min(CAST(amount AS DOUBLE)) AS min, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median, quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3,
       avg(CAST(amount AS DOUBLE)) AS mean, max(CAST(amount AS DOUBLE)) AS max,
       CAST(count(*) - count(amount) AS BIGINT) AS nulls
FROM purchases
UNION ALL
SELECT 'offer_coins', min(CAST(offer_coins AS DOUBLE)), quantile_cont(CAST(offer_coins AS DOUBLE), 0.25),
       quantile_cont(CAST(offer_coins AS DOUBLE), 0.5), quantile_cont(CAST(offer_coins AS DOUBLE), 0.75),
       avg(CAST(offer_coins AS DOUBLE)), max(CAST(offer_coins AS DOUBLE)), CAST(count(*) - count(offer_coins) AS BIGINT)
FROM purchases
UNION ALL
SELECT 'level', min(CAST(level AS DOUBLE)), quantile_cont(CAST(level AS DOUBLE), 0.25),
       quantile_cont(CAST(level AS DOUBLE), 0.5), quantile_cont(CAST(level AS DOUBLE), 0.75),
       avg(CAST(level AS DOUBLE)), max(CAST(level AS DOUBLE)), CAST(count(*) - count(level) AS BIGINT)
FROM purchases
