-- Ten latest days of ZQX with previous close and percent change, both rounded half away from zero.
WITH w AS (
  SELECT symbol, "date", price,
         lag(price) OVER (PARTITION BY symbol ORDER BY "date") AS prev,
         (price * 10000)::HUGEINT AS l,
         ((lag(price) OVER (PARTITION BY symbol ORDER BY "date")) * 10000)::HUGEINT AS f
  FROM price_history WHERE symbol = 'ZQX')
SELECT * FROM (
  SELECT symbol, "date", price,
         (sign(f) * ((2 * abs(f) + 100) // 200))::DOUBLE / 100 AS prev_close,
         CASE WHEN f <> 0 THEN (sign(l - f) * sign(f) * ((20000 * abs(l - f) + abs(f)) // (2 * abs(f))))::DOUBLE / 100 END AS pct_change
  FROM w ORDER BY "date" DESC LIMIT 10)
ORDER BY "date"
