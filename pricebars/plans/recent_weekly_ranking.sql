-- Rounded weekly-gain ranking restricted to the four latest year-weeks in the table, newest first.
WITH d AS (
  SELECT DISTINCT symbol, strftime("date", '%Y-%W') AS week,
         (first_value(price) OVER w * 10000)::HUGEINT AS f, (last_value(price) OVER w * 10000)::HUGEINT AS l
  FROM price_history
  WINDOW w AS (PARTITION BY symbol, strftime("date", '%Y-%W') ORDER BY "date"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
g AS (
  SELECT week, symbol,
         CASE WHEN f <> 0 THEN sign(l - f) * sign(f) * ((20000 * abs(l - f) + abs(f)) // (2 * abs(f))) END AS cents
  FROM d),
ranked AS (
  SELECT week, symbol, cents::DOUBLE / 100 AS weekly_gain,
         (rank() OVER (PARTITION BY week ORDER BY cents DESC NULLS LAST))::INTEGER AS rank_in_week
  FROM g)
SELECT * FROM ranked
WHERE week IN (SELECT DISTINCT week FROM ranked ORDER BY week DESC LIMIT 4)
ORDER BY week DESC, rank_in_week, symbol
