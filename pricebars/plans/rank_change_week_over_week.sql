-- Weekly rank beside the rank of the symbol's previous ranked year-week.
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
r AS (SELECT *, (rank() OVER (PARTITION BY year_week ORDER BY cents DESC NULLS LAST))::INTEGER AS rank_in_week FROM g)
SELECT year_week, symbol, rank_in_week,
       lag(year_week) OVER (PARTITION BY symbol ORDER BY year_week) AS prev_week,
       lag(rank_in_week) OVER (PARTITION BY symbol ORDER BY year_week) AS prev_rank,
       lag(rank_in_week) OVER (PARTITION BY symbol ORDER BY year_week) - rank_in_week AS rank_change
FROM r
