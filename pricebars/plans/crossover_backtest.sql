-- Per symbol: compounded gain of positions held from each upward crossing to the next downward one, and of holding throughout.
WITH m AS (
  SELECT symbol, "date", price,
         (sum(price) OVER w5)::DECIMAL(30,4) AS s5, (count(price) OVER w5)::DECIMAL(2,0) AS n5,
         (sum(price) OVER w7)::DECIMAL(30,4) AS s7, (count(price) OVER w7)::DECIMAL(2,0) AS n7
  FROM price_history
  WINDOW w5 AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
d AS (
  SELECT *, CASE WHEN n5 > 0 THEN sign(s5 * n7 - s7 * n5) END AS side FROM m),
p AS (
  SELECT *, lag(side) OVER (PARTITION BY symbol ORDER BY "date") AS before FROM d),
c AS (
  SELECT symbol, "date", price, side > 0 AS up FROM p
  WHERE (before <= 0 AND side > 0) OR (before >= 0 AND side < 0)),
opened AS (
  SELECT * FROM c WHERE up AND coalesce(
    (SELECT NOT e.up FROM c e WHERE e.symbol = c.symbol AND e."date" < c."date" ORDER BY e."date" DESC LIMIT 1), true)),
closed AS (
  SELECT o.symbol, o.price AS entry_price, coalesce(
    (SELECT min(x."date") FROM c x WHERE x.symbol = o.symbol AND x."date" > o."date" AND NOT x.up),
    (SELECT max(h."date") FROM price_history h WHERE h.symbol = o.symbol)) AS exit_date
  FROM opened o),
positions AS (
  SELECT q.symbol, q.entry_price, h.price AS exit_price
  FROM closed q JOIN price_history h ON h.symbol = q.symbol AND h."date" = q.exit_date
  WHERE q.entry_price > 0 AND h.price > 0),
gains AS (
  SELECT symbol, count(*) AS positions, count(*) FILTER (WHERE exit_price > entry_price) AS wins,
         (product(exit_price::DOUBLE / entry_price::DOUBLE) - 1) * 100 AS signal_gain
  FROM positions GROUP BY symbol),
held AS (
  SELECT symbol, arg_min(price, "date") FILTER (WHERE price IS NOT NULL) AS first_close,
         arg_max(price, "date") FILTER (WHERE price IS NOT NULL) AS last_close
  FROM price_history GROUP BY symbol)
SELECT symbol, coalesce(positions, 0) AS positions, coalesce(wins, 0) AS wins, coalesce(signal_gain, 0) AS signal_gain,
       CASE WHEN first_close <> 0 THEN ((last_close - first_close) / first_close * 100)::DOUBLE END AS hold_gain
FROM held LEFT JOIN gains USING (symbol)
