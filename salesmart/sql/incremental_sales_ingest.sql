SELECT DISTINCT *, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS landing_date
FROM sales_transactions
