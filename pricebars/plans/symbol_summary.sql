-- Per symbol: span, rows, first and last non-NULL close, total gain and price range.
SELECT symbol, count(*) AS "rows", min("date") AS first_date, max("date") AS last_date,
       arg_min(price, "date") FILTER (WHERE price IS NOT NULL) AS first_close,
       arg_max(price, "date") FILTER (WHERE price IS NOT NULL) AS last_close,
       CASE WHEN arg_min(price, "date") FILTER (WHERE price IS NOT NULL) <> 0 THEN
         ((arg_max(price, "date") FILTER (WHERE price IS NOT NULL) - arg_min(price, "date") FILTER (WHERE price IS NOT NULL))
          / arg_min(price, "date") FILTER (WHERE price IS NOT NULL) * 100)::DOUBLE END AS total_gain,
       min(price) AS min_price, max(price) AS max_price
FROM price_history GROUP BY symbol
