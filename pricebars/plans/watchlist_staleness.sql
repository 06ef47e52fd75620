-- Listed symbols with their last stored day and lag behind the newest stored day.
SELECT w.symbol, l.last_date,
       (SELECT max("date") FROM price_history) - l.last_date AS days_behind,
       l.last_date IS NULL AS never_loaded
FROM watchlist w LEFT JOIN (SELECT symbol, max("date") AS last_date FROM price_history GROUP BY symbol) l
  ON l.symbol = w.symbol
WHERE w.removed_on IS NULL
