-- Days where the five-row mean crosses the seven-row mean, compared as exact fractions with the previous stored row.
WITH m AS (
  SELECT symbol, "date",
         (sum(price) OVER w5)::DECIMAL(30,4) AS s5, (count(price) OVER w5)::DECIMAL(2,0) AS n5,
         (sum(price) OVER w7)::DECIMAL(30,4) AS s7, (count(price) OVER w7)::DECIMAL(2,0) AS n7
  FROM price_history
  WINDOW w5 AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
d AS (
  SELECT *, CASE WHEN n5 > 0 THEN sign(s5 * n7 - s7 * n5) END AS side FROM m),
p AS (
  SELECT *, lag(side) OVER (PARTITION BY symbol ORDER BY "date") AS before FROM d)
SELECT symbol, "date", CASE WHEN side > 0 THEN 'up' ELSE 'down' END AS direction,
       s5::DOUBLE / n5::DOUBLE AS ma5, s7::DOUBLE / n7::DOUBLE AS ma7
FROM p
WHERE (before <= 0 AND side > 0) OR (before >= 0 AND side < 0)
