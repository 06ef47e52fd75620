-- Swings, dependence on the market and worst fall of each symbol, from prices above 0.
WITH used AS (SELECT symbol, "date", price FROM price_history WHERE price > 0),
rows AS (
  SELECT symbol, "date", price, max(price) OVER (PARTITION BY symbol ORDER BY "date") AS peak,
         (price::DOUBLE / lag(price::DOUBLE) OVER (PARTITION BY symbol ORDER BY "date") - 1) * 100 AS change
  FROM used),
market AS (SELECT "date", avg(change) AS market FROM rows GROUP BY 1),
risk AS (
  SELECT symbol, count(change) AS changes, stddev_samp(change) AS volatility,
         CASE WHEN count(change) > 1 AND var_samp(market) FILTER (change IS NOT NULL) > 0
              THEN covar_samp(change, market) / var_samp(market) FILTER (change IS NOT NULL) END AS beta
  FROM rows JOIN market USING ("date") GROUP BY 1),
falls AS (
  SELECT symbol, (1 - price::DOUBLE / peak::DOUBLE) * 100 AS fall, "date",
         row_number() OVER (PARTITION BY symbol ORDER BY price::DOUBLE / peak::DOUBLE, "date") AS k
  FROM rows)
SELECT s.symbol, coalesce(changes, 0) AS changes, volatility, beta, fall AS max_drawdown,
       CASE WHEN fall > 0 THEN "date" END AS trough_date
FROM (SELECT DISTINCT symbol FROM price_history) s
LEFT JOIN risk USING (symbol) LEFT JOIN (SELECT * FROM falls WHERE k = 1) USING (symbol)
