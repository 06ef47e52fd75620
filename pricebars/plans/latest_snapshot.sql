-- Latest row per symbol with close, previous close, change and five-row mean over the full history.
WITH d AS (
  SELECT symbol, "date", price::DOUBLE AS close_price,
         (lag(price) OVER w)::DOUBLE AS prev_close,
         (sum(price) OVER w5)::DOUBLE / nullif(count(price) OVER w5, 0) AS moving_avg_5d,
         row_number() OVER (PARTITION BY symbol ORDER BY "date" DESC) AS rn
  FROM price_history
  WINDOW w AS (PARTITION BY symbol ORDER BY "date"),
         w5 AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT symbol, "date", close_price, prev_close,
       CASE WHEN prev_close <> 0 THEN (close_price - prev_close) / prev_close * 100 END AS pct_change,
       moving_avg_5d
FROM d WHERE rn = 1
