-- needs: enrich_sales
SELECT store_id, store_name, product_category, orders,
       CAST(sales_value AS DECIMAL(28,2)) AS sales_value, CAST(cost_value AS DECIMAL(28,2)) AS cost_value,
       CASE WHEN sales_value <> 0 THEN
           CAST(sign(sales_value - cost_value) * sign(sales_value)
                * ((2 * abs(CAST((sales_value - cost_value) * 100 AS HUGEINT)) * 10000
                    + abs(CAST(sales_value * 100 AS HUGEINT)))
                   // (2 * abs(CAST(sales_value * 100 AS HUGEINT)))) AS DOUBLE) / 100
       END AS margin_pct
FROM (
    SELECT store_id, store_name, product_category, count(*) AS orders,
           sum(sale_unit_price * quantity) AS sales_value, sum(cost_price * quantity) AS cost_value
    FROM enrich_sales
    WHERE sale_unit_price IS NOT NULL AND quantity IS NOT NULL AND cost_price IS NOT NULL
    GROUP BY store_id, store_name, product_category
)
