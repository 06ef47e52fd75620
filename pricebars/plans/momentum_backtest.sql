-- Mean gain over a week of the symbols ranked in the first ten places the week before, beside that of all symbols.
WITH d AS (
  SELECT DISTINCT symbol, strftime("date", '%Y-%W') AS year_week,
         (first_value(price) OVER w * 10000)::HUGEINT AS f, (last_value(price) OVER w * 10000)::HUGEINT AS l
  FROM price_history
  WINDOW w AS (PARTITION BY symbol, strftime("date", '%Y-%W') ORDER BY "date"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
g AS (SELECT *, CASE WHEN f <> 0 THEN sign(l - f) * sign(f) * ((20000 * abs(l - f) + abs(f)) // (2 * abs(f))) END AS cents FROM d),
ranked AS (SELECT *, rank() OVER (PARTITION BY year_week ORDER BY cents DESC NULLS LAST) AS place FROM g),
weeks AS (SELECT year_week, lag(year_week) OVER (ORDER BY year_week) AS week_before FROM (SELECT DISTINCT year_week FROM d)),
returns AS (
  SELECT w.year_week, (r.l - b.l)::DOUBLE / b.l::DOUBLE * 100 AS gain, b.cents IS NOT NULL AND b.place <= 10 AS winner
  FROM weeks w JOIN ranked r ON r.year_week = w.year_week JOIN ranked b ON b.symbol = r.symbol AND b.year_week = w.week_before
  WHERE r.l > 0 AND b.l > 0),
by_week AS (
  SELECT w.year_week, count(*) FILTER (winner) AS winners, avg(r.gain) FILTER (winner) AS winners_gain, avg(r.gain) AS market_gain
  FROM weeks w LEFT JOIN returns r ON r.year_week = w.year_week WHERE week_before IS NOT NULL GROUP BY 1)
SELECT *, (exp(sum(ln(1 + coalesce(winners_gain, 0) / 100)) OVER (ORDER BY year_week)) - 1) * 100 AS winners_total,
       (exp(sum(ln(1 + coalesce(market_gain, 0) / 100)) OVER (ORDER BY year_week)) - 1) * 100 AS market_total
FROM by_week
