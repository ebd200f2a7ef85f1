SELECT date_trunc('hour', ingest_ts AT TIME ZONE 'UTC') AS window_start, count(*) AS rows_landed,
       count(*) FILTER (WHERE date_diff('day', sale_date, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE)) > 7) AS late_rows,
       count(*) FILTER (WHERE sale_date IS NULL) AS missing_date_rows
FROM sales_transactions
GROUP BY 1
