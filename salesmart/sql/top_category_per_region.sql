-- needs: enrich_sales
SELECT region_name, product_category, CAST(sales AS DOUBLE) AS total_sales
FROM (
    SELECT region_name, product_category, sum(final_amount) AS sales
    FROM enrich_sales
    GROUP BY region_name, product_category
)
QUALIFY rank() OVER (PARTITION BY region_name ORDER BY sales DESC) = 1
