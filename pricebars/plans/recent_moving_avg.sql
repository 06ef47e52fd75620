-- Ten latest days of ZQX with the five-row mean rounded half away from zero from its exact value.
WITH w AS (
  SELECT symbol, "date", price,
         (sum(price) OVER f * 10000)::HUGEINT AS s, count(price) OVER f AS n
  FROM price_history WHERE symbol = 'ZQX'
  WINDOW f AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT * FROM (
  SELECT symbol, "date", price,
         CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)))::DOUBLE / 100 END AS moving_avg_5d
  FROM w ORDER BY "date" DESC LIMIT 10)
ORDER BY "date"
