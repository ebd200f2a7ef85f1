-- needs: enrich_sales
SELECT CAST(3 - (grouping(region_name) + grouping(product_category) + grouping(year)) AS INTEGER) AS level,
       region_name, product_category, year,
       CAST(sum(final_amount) AS DOUBLE) AS total_sales, count(*) AS total_orders
FROM enrich_sales
GROUP BY ROLLUP (region_name, product_category, year)
