-- Seven-row trailing mean of the close per symbol.
SELECT symbol, "date", price,
       (sum(price) OVER w)::DOUBLE / nullif(count(price) OVER w, 0) AS moving_avg_7d
FROM price_history
WINDOW w AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY symbol, "date"
