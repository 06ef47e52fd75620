-- Per year-week, the values at ranks ceil(q * n) (q = 0.25, 0.5, 0.75) of the symbols' unrounded weekly gains.
WITH g AS (
  SELECT symbol, strftime("date", '%Y-%W') AS year_week,
         arg_min_null(price, "date") AS f, arg_max_null(price, "date") AS l
  FROM price_history GROUP BY 1, 2),
k AS (SELECT year_week, ((l - f) / f * 100)::DOUBLE AS gain FROM g WHERE f <> 0 AND l IS NOT NULL),
s AS (SELECT year_week, count(*) AS n, list_sort(list(gain)) AS v FROM k GROUP BY year_week)
SELECT year_week, n, v[ceil(0.25 * n)::BIGINT] AS q1, v[ceil(0.5 * n)::BIGINT] AS q2, v[ceil(0.75 * n)::BIGINT] AS q3 FROM s
