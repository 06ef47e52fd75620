-- Beside each bar, the first and last close of its symbol's year-week.
SELECT symbol, "date", price,
       first_value(price) OVER w AS week_first_close, last_value(price) OVER w AS week_last_close
FROM price_history
WINDOW w AS (PARTITION BY symbol, strftime("date", '%Y-%W') ORDER BY "date"
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
