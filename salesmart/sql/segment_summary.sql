-- needs: enrich_sales
SELECT segment, region_name, year, month,
       CAST(sum(final_amount) AS DOUBLE) AS total_sales,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sign(sum(final_amount))
            * ((2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)) + count(final_amount))
               // (2 * count(final_amount))) AS DOUBLE) / 100 AS avg_order_value,
       CAST(sum(discount_amount) AS DOUBLE) AS total_discount
FROM enrich_sales
GROUP BY segment, region_name, year, month
