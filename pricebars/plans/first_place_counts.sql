-- Year-weeks ranked in and year-weeks ranked first (rounded gains), per symbol.
WITH d AS (
  SELECT DISTINCT symbol, strftime("date", '%Y-%W') AS year_week,
         (first_value(price) OVER w * 10000)::HUGEINT AS f, (last_value(price) OVER w * 10000)::HUGEINT AS l
  FROM price_history
  WINDOW w AS (PARTITION BY symbol, strftime("date", '%Y-%W') ORDER BY "date"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
g AS (
  SELECT year_week, symbol,
         CASE WHEN f <> 0 THEN sign(l - f) * sign(f) * ((20000 * abs(l - f) + abs(f)) // (2 * abs(f))) END AS cents
  FROM d),
r AS (SELECT *, rank() OVER (PARTITION BY year_week ORDER BY cents DESC NULLS LAST) AS rk FROM g)
SELECT symbol, count(*) AS weeks, count(*) FILTER (WHERE rk = 1 AND cents IS NOT NULL) AS first_places,
       (count(*) FILTER (WHERE rk = 1 AND cents IS NOT NULL))::DOUBLE / count(*) AS share
FROM r GROUP BY symbol
