-- needs: segment_summary
SELECT segment,
       CAST(sum(CAST(total_sales AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(unique_customers) AS BIGINT) AS total_customers,
       CAST(sign(sum(CAST(avg_order_value AS DECIMAL(38,2))))
            * ((2 * abs(CAST(sum(CAST(avg_order_value AS DECIMAL(38,2))) * 100 AS HUGEINT))
                + count(avg_order_value))
               // (2 * count(avg_order_value))) AS DOUBLE) / 100 AS avg_order_value
FROM segment_summary
GROUP BY segment
