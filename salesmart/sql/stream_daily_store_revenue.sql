-- needs: stream_sales_dedup
SELECT store_id, sale_date, count(*) AS completed_orders, CAST(sum(final_amount) AS DECIMAL(28,2)) AS revenue
FROM stream_sales_dedup
WHERE sale_status = 'Completed' AND final_amount > 0 AND store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, sale_date
