-- The four most recent year-weeks and their number of symbols.
SELECT strftime("date", '%Y-%W') AS year_week, count(DISTINCT symbol) AS symbols
FROM price_history GROUP BY 1 ORDER BY 1 DESC LIMIT 4
