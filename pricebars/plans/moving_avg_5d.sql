-- Five-row trailing mean of the close per symbol: exact decimal sum over the frame divided by the non-NULL count.
SELECT symbol, "date", price::DOUBLE AS close_price,
       (sum(price) OVER w)::DOUBLE / nullif(count(price) OVER w, 0) AS moving_avg_5d
FROM price_history
WINDOW w AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
