-- needs: enrich_sales, clean_regions
SELECT e.store_id, e.store_name, e.store_type, r.region_name AS store_region_name,
       CAST(sum(e.final_amount) AS DOUBLE) AS total_sales,
       CAST(sum(e.profit) AS DOUBLE) AS total_profit,
       count(*) AS total_orders,
       count(DISTINCT e.customer_id) AS unique_customers
FROM enrich_sales AS e
LEFT JOIN clean_regions AS r ON e.store_region_id = r.region_id
GROUP BY e.store_id, e.store_name, e.store_type, r.region_name
