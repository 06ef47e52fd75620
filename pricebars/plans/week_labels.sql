-- Monday-first week number (strftime %W) and year-week label of every bar.
SELECT symbol, "date", strftime("date", '%W') AS week, strftime("date", '%Y-%W') AS year_week FROM price_history
