-- Per date, the values at ranks ceil(q * n) (q = 0.1, 0.5, 0.9) of the day-over-day changes, smallest first.
WITH c AS (
  SELECT "date", (price::DOUBLE - prev::DOUBLE) / prev::DOUBLE * 100 AS pct
  FROM (SELECT "date", price, lag(price) OVER (PARTITION BY symbol ORDER BY "date") AS prev FROM price_history)
  WHERE prev <> 0 AND price IS NOT NULL),
g AS (SELECT "date", count(*) AS n, list_sort(list(pct)) AS v FROM c GROUP BY "date")
SELECT "date", n, v[ceil(0.1 * n)::BIGINT] AS p10, v[ceil(0.5 * n)::BIGINT] AS p50, v[ceil(0.9 * n)::BIGINT] AS p90 FROM g
