SELECT DISTINCT sale_id, ingest_ts, sale_date, sale_status,
       CAST(date_diff('day', sale_date, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lateness_days
FROM sales_transactions
WHERE sale_date IS NOT NULL
  AND date_diff('day', sale_date, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE)) > 7
