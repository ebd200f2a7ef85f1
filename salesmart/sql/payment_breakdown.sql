-- needs: enrich_sales
SELECT payment_method,
       CAST(sum(final_amount) AS DOUBLE) AS total_revenue,
       count(*) AS total_orders,
       CAST(sign(sum(final_amount))
            * ((2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)) + count(final_amount))
               // (2 * count(final_amount))) AS DOUBLE) / 100 AS avg_order_value
FROM enrich_sales
WHERE payment_method IS NOT NULL
GROUP BY payment_method
ORDER BY total_revenue DESC, payment_method ASC
LIMIT 6
