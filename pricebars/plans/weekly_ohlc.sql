-- Weekly bars: open on the earliest date, max high, min low, close on the latest date.
SELECT symbol, strftime("date", '%Y-%W') AS year_week,
       arg_min_null("open", "date") AS "open", max(high) AS high, min(low) AS low,
       arg_max_null(price, "date") AS "close", count(*) AS days
FROM price_history GROUP BY 1, 2
