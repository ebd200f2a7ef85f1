WITH closes AS (
    SELECT DISTINCT CAST(date_trunc('month', ingest_ts) AS DATE) AS close_month FROM sales_transactions
), state AS (
    SELECT close_month, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS orders, sum(final_amount) AS revenue
    FROM (
        SELECT c.close_month, s.* FROM closes AS c
        JOIN sales_transactions AS s ON CAST(date_trunc('month', s.ingest_ts) AS DATE) <= c.close_month
        QUALIFY row_number() OVER (PARTITION BY c.close_month, s.sale_id ORDER BY s.ingest_ts DESC) = 1
    ) AS known
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND final_amount > 0 AND sale_status = 'Completed'
    GROUP BY ALL
), every AS (
    SELECT c.close_month, m.sale_month
    FROM closes AS c
    JOIN (SELECT sale_month, min(close_month) AS since FROM state GROUP BY sale_month) AS m ON c.close_month >= m.since
)
SELECT e.close_month, e.sale_month, coalesce(s.orders, 0) AS orders, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(s.revenue, 0) - coalesce(lag(coalesce(s.revenue, 0)) OVER (PARTITION BY e.sale_month ORDER BY e.close_month), 0) AS DECIMAL(28,2)) AS change
FROM every AS e
LEFT JOIN state AS s ON e.close_month = s.close_month AND e.sale_month IS NOT DISTINCT FROM s.sale_month
