SELECT store_id, session_start, session_end, rows_landed, sales,
       (epoch_us(session_start) - epoch_us(lag(session_end) OVER (PARTITION BY store_id ORDER BY session_start))) / 3600000000.0 AS silent_hours
FROM (
    SELECT store_id, min(ingest_ts) AS session_start, max(ingest_ts) AS session_end, count(*) AS rows_landed, count(DISTINCT sale_id) AS sales
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY store_id ORDER BY ingest_ts RANGE UNBOUNDED PRECEDING) AS session
        FROM (
            SELECT store_id, sale_id, ingest_ts,
                   CASE WHEN epoch_us(ingest_ts) - epoch_us(lag(ingest_ts) OVER (PARTITION BY store_id ORDER BY ingest_ts)) < 172800000000 THEN 0 ELSE 1 END AS opens
            FROM sales_transactions WHERE store_id IS NOT NULL
        ) AS gaps
    ) AS numbered
    GROUP BY store_id, session
) AS sessions
