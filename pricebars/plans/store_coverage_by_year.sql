-- Rows per symbol and calendar year, with span and NULL prices.
SELECT symbol, year("date")::INTEGER AS "year", count(*) AS "rows", min("date") AS first_date, max("date") AS last_date,
       count(*) FILTER (WHERE price IS NULL) AS null_prices
FROM price_history GROUP BY 1, 2
