-- needs: enrich_sales
SELECT region_name, customer_id, full_name, CAST(sales AS DOUBLE) AS total_sales, orders, CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT region_name, customer_id, max(full_name) AS full_name, sum(final_amount) AS sales, count(*) AS orders,
           rank() OVER (PARTITION BY region_name ORDER BY sum(final_amount) DESC) AS rnk
    FROM enrich_sales WHERE customer_id IS NOT NULL
    GROUP BY region_name, customer_id
)
WHERE rnk <= 3
