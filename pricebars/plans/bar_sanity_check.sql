-- Stored bars breaking a price rule; the first broken rule names the problem.
SELECT symbol, "date", problem FROM (
  SELECT symbol, "date", CASE
    WHEN price IS NULL THEN 'null_price'
    WHEN price <= 0 THEN 'nonpositive_price'
    WHEN "open" IS NULL OR high IS NULL OR low IS NULL THEN 'null_range'
    WHEN high < low THEN 'high_below_low'
    WHEN price < low OR price > high THEN 'close_outside_range'
    WHEN "open" < low OR "open" > high THEN 'open_outside_range' END AS problem
  FROM price_history)
WHERE problem IS NOT NULL
