-- Per date, symbols ranked in the top ten by exact day-over-day change (ties included).
WITH d AS (
  SELECT symbol, "date", price, lag(price) OVER (PARTITION BY symbol ORDER BY "date") AS prev FROM price_history),
k AS (
  SELECT "date", symbol,
         (price::DOUBLE - prev::DOUBLE) / prev::DOUBLE * 100 AS pct_change,
         ((price * 10000)::HUGEINT - (prev * 10000)::HUGEINT) * (10::HUGEINT ** 20) // (prev * 10000)::HUGEINT AS exact
  FROM d WHERE prev <> 0 AND price IS NOT NULL),
r AS (SELECT *, (rank() OVER (PARTITION BY "date" ORDER BY exact DESC))::INTEGER AS rank_in_day FROM k)
SELECT "date", symbol, pct_change, rank_in_day FROM r WHERE rank_in_day <= 10
