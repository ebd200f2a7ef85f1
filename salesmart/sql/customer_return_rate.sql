SELECT customer_id, count(*) AS purchases, count(*) FILTER (WHERE sale_status = 'Returned') AS returns,
       CAST(round(CAST(count(*) FILTER (WHERE sale_status = 'Returned') AS DECIMAL(20,0)) / count(*), 4) AS DOUBLE) AS return_rate
FROM (
    SELECT * FROM sales_transactions
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingest_ts DESC) = 1
)
WHERE customer_id IS NOT NULL AND sale_status IN ('Completed', 'Returned')
GROUP BY customer_id
