-- Rank by exact weekly gain within bare week numbers (years pooled); exact order via scaled integer quotients.
WITH d AS (
  SELECT DISTINCT symbol, strftime("date", '%W') AS week,
         first_value(price) OVER w AS f, last_value(price) OVER w AS l
  FROM price_history
  WINDOW w AS (PARTITION BY symbol, strftime("date", '%W') ORDER BY "date"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
g AS (
  SELECT week, symbol,
         CASE WHEN f <> 0 THEN ((l - f) / f * 100)::DOUBLE END AS weekly_gain,
         CASE WHEN f <> 0 THEN ((l * 10000)::HUGEINT - (f * 10000)::HUGEINT) * (10::HUGEINT ** 20) // (f * 10000)::HUGEINT END AS k
  FROM d)
SELECT week, symbol, weekly_gain, (rank() OVER (PARTITION BY week ORDER BY k DESC NULLS LAST))::INTEGER AS rank_in_week
FROM g ORDER BY week, rank_in_week, symbol
