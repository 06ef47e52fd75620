-- Key values with a NULL part or more than one row.
SELECT symbol, "date", CASE WHEN symbol IS NULL OR "date" IS NULL THEN 'null_key' ELSE 'repeated' END AS problem,
       count(*) AS copies
FROM price_history GROUP BY symbol, "date"
HAVING count(*) > 1 OR symbol IS NULL OR "date" IS NULL
