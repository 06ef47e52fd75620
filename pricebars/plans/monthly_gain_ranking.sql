-- Rank symbols within each month by exact gain from the month's first to last stored close.
WITH g AS (
  SELECT strftime("date", '%Y-%m') AS month, symbol,
         arg_min_null(price, "date") AS f, arg_max_null(price, "date") AS l
  FROM price_history GROUP BY 1, 2),
k AS (
  SELECT month, symbol,
         CASE WHEN f <> 0 THEN ((l - f) / f * 100)::DOUBLE END AS gain,
         CASE WHEN f <> 0 THEN ((l * 10000)::HUGEINT - (f * 10000)::HUGEINT) * (10::HUGEINT ** 20) // (f * 10000)::HUGEINT END AS exact
  FROM g)
SELECT month, symbol, gain, (rank() OVER (PARTITION BY month ORDER BY exact DESC NULLS LAST))::INTEGER AS rank_in_month
FROM k
