-- Day-over-day percent change against the previous stored row, in double arithmetic.
SELECT symbol, "date", close_price, prev_close,
       CASE WHEN prev_close <> 0 THEN (close_price - prev_close) / prev_close * 100 END AS pct_change
FROM (SELECT symbol, "date", price::DOUBLE AS close_price,
             (lag(price) OVER (PARTITION BY symbol ORDER BY "date"))::DOUBLE AS prev_close
      FROM price_history)
