-- First and last close per symbol and year-week, taken with whole-partition FIRST_VALUE/LAST_VALUE and DISTINCT.
WITH d AS (
  SELECT symbol, strftime("date", '%Y-%W') AS year_week,
         first_value(price) OVER w AS first_close, last_value(price) OVER w AS last_close,
         count(*) OVER w AS days
  FROM price_history
  WINDOW w AS (PARTITION BY symbol, strftime("date", '%Y-%W') ORDER BY "date"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT DISTINCT symbol, year_week, first_close, last_close,
       CASE WHEN first_close <> 0 THEN ((last_close - first_close) / first_close * 100)::DOUBLE END AS weekly_gain,
       days
FROM d
