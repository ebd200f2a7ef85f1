-- needs: clean_sales, clean_customers, clean_stores, clean_regions
SELECT h.region_name AS home_region, p.region_name AS store_region, count(*) AS orders,
       count(DISTINCT s.customer_id) AS customers, CAST(sum(s.final_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(s.final_amount) AS DOUBLE) / CAST(sum(sum(s.final_amount)) OVER (PARTITION BY h.region_name) AS DOUBLE) AS home_share
FROM clean_sales AS s
LEFT JOIN clean_customers AS c ON s.customer_id = c.customer_id
LEFT JOIN clean_regions AS h ON c.region_id = h.region_id
LEFT JOIN clean_stores AS st ON s.store_id = st.store_id
LEFT JOIN clean_regions AS p ON st.store_region_id = p.region_id
GROUP BY h.region_name, p.region_name
