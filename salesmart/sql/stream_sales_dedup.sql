SELECT * FROM sales_transactions
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingest_ts) = 1
