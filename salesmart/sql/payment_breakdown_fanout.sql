-- needs: segment_summary, enrich_sales
SELECT payment_method,
       CAST(sum(CAST(g.total_sales AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(g.total_orders) AS BIGINT) AS total_orders,
       CAST(sign(sum(CAST(g.avg_order_value AS DECIMAL(38,2))))
            * ((2 * abs(CAST(sum(CAST(g.avg_order_value AS DECIMAL(38,2))) * 100 AS HUGEINT))
                + count(g.avg_order_value))
               // (2 * count(g.avg_order_value))) AS DOUBLE) / 100 AS avg_order_value
FROM segment_summary AS g
JOIN enrich_sales AS e ON g.region_name = e.region_name
WHERE e.payment_method IS NOT NULL
GROUP BY payment_method
ORDER BY total_revenue DESC, payment_method ASC
LIMIT 6
