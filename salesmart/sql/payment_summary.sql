-- needs: enrich_sales
SELECT payment_method, year, month,
       CAST(sum(final_amount) AS DOUBLE) AS total_sales,
       count(*) AS total_orders,
       CAST(sign(sum(final_amount))
            * ((2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)) + count(final_amount))
               // (2 * count(final_amount))) AS DOUBLE) / 100 AS avg_order_value
FROM enrich_sales
GROUP BY payment_method, year, month
