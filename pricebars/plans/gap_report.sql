-- Missing weekdays inside each symbol's span; runs found as islands of consecutive weekday ordinals.
WITH span AS (SELECT symbol, min("date") AS lo, max("date") AS hi FROM price_history GROUP BY symbol),
cal AS (
  SELECT symbol, d::DATE AS "date" FROM span, generate_series(lo + 1, hi - 1, INTERVAL 1 DAY) AS t(d)
  WHERE isodow(d) <= 5),
missing AS (
  SELECT c.symbol, c."date" FROM cal c ANTI JOIN price_history p ON p.symbol = c.symbol AND p."date" = c."date"),
ord AS (
  SELECT symbol, "date",
         5 * (("date" - DATE '1970-01-05') // 7) + (("date" - DATE '1970-01-05') % 7)
           - row_number() OVER (PARTITION BY symbol ORDER BY "date") AS island
  FROM missing)
SELECT symbol, "date", (count(*) OVER (PARTITION BY symbol, island))::INTEGER AS run_length FROM ord
