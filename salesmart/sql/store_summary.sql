-- needs: enrich_sales
SELECT store_id, store_name, store_type, store_city, region_name,
       CAST(sum(final_amount) AS DOUBLE) AS total_sales,
       CAST(sum(profit) AS DOUBLE) AS total_profit,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sign(sum(final_amount))
            * ((2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)) + count(final_amount))
               // (2 * count(final_amount))) AS DOUBLE) / 100 AS avg_order_value
FROM enrich_sales
GROUP BY store_id, store_name, store_type, store_city, region_name
