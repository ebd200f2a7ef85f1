SELECT sale_id, ingest_ts, reason, copies
FROM (
    SELECT sale_id, ingest_ts, copies,
           CASE WHEN ingest_ts < max(ingest_ts) OVER (PARTITION BY sale_id) THEN 'superseded'
                WHEN customer_id IS NULL OR product_id IS NULL OR final_amount IS NULL THEN 'missing_key'
                WHEN final_amount <= 0 THEN 'non_positive_amount'
                WHEN sale_status IS NULL OR sale_status <> 'Completed' THEN 'not_completed'
           END AS reason
    FROM (
        SELECT sale_id, ingest_ts, any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
               any_value(final_amount) AS final_amount, any_value(sale_status) AS sale_status, count(*) AS copies
        FROM sales_transactions
        GROUP BY sale_id, ingest_ts
    ) AS versions
) AS judged
WHERE reason IS NOT NULL
