-- Each symbol's year-week of greatest exact gain, earliest on a tie, and its number of gained weeks.
WITH g AS (
  SELECT symbol, strftime("date", '%Y-%W') AS year_week,
         arg_min_null(price, "date") AS f, arg_max_null(price, "date") AS l
  FROM price_history GROUP BY 1, 2),
k AS (
  SELECT symbol, year_week, ((l - f) / f * 100)::DOUBLE AS weekly_gain,
         ((l * 10000)::HUGEINT - (f * 10000)::HUGEINT) * (10::HUGEINT ** 20) // (f * 10000)::HUGEINT AS exact
  FROM g WHERE f <> 0 AND l IS NOT NULL)
SELECT symbol, year_week, weekly_gain, weeks FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY exact DESC, year_week) AS rn,
         count(*) OVER (PARTITION BY symbol) AS weeks
  FROM k)
WHERE rn = 1
