-- needs: clean_returns
SELECT s.product_id, count(*) AS sold, count(r.sale_id) AS returned,
       CAST(coalesce(sum(r.refund), 0) AS DECIMAL(28,2)) AS refund_total,
       CAST(round(CAST(count(r.sale_id) AS DECIMAL(20,0)) / count(*), 4) AS DOUBLE) AS return_rate
FROM (
    SELECT * FROM sales_transactions
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingest_ts DESC) = 1
) AS s
LEFT JOIN (SELECT sale_id, sum(refund_amount) AS refund FROM clean_returns GROUP BY sale_id) AS r
    ON s.sale_id = r.sale_id
WHERE s.product_id IS NOT NULL AND s.sale_status IN ('Completed', 'Returned')
GROUP BY s.product_id
