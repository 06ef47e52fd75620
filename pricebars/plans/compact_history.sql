-- Each symbol's 100 latest stored rows.
SELECT symbol, "date", "open", high, low, price FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "date" DESC) AS rn FROM price_history)
WHERE rn <= 100
