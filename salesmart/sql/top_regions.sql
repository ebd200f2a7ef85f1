-- needs: monthly_summary
SELECT region_name, zone, total_revenue, total_orders, avg_order_value, profit_margin_pct
FROM (
    SELECT region_name, zone,
           CAST(sum(CAST(total_sales AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
           CAST(sum(total_orders) AS BIGINT) AS total_orders,
           CAST(sign(sum(CAST(avg_order_value AS DECIMAL(38,2))))
                * ((2 * abs(CAST(sum(CAST(avg_order_value AS DECIMAL(38,2))) * 100 AS HUGEINT))
                    + count(avg_order_value))
                   // (2 * count(avg_order_value))) AS DOUBLE) / 100 AS avg_order_value,
           CASE WHEN sum(CAST(total_sales AS DECIMAL(38,2))) <> 0 THEN
               CAST(sign(sum(CAST(total_profit AS DECIMAL(38,2)))) * sign(sum(CAST(total_sales AS DECIMAL(38,2))))
                    * ((2 * abs(CAST(sum(CAST(total_profit AS DECIMAL(38,2))) * 100 AS HUGEINT)) * 10000
                        + abs(CAST(sum(CAST(total_sales AS DECIMAL(38,2))) * 100 AS HUGEINT)))
                       // (2 * abs(CAST(sum(CAST(total_sales AS DECIMAL(38,2))) * 100 AS HUGEINT)))) AS DOUBLE) / 100
           END AS profit_margin_pct
    FROM monthly_summary
    GROUP BY region_name, zone
) AS per_region
ORDER BY total_revenue DESC, region_name ASC NULLS FIRST, zone ASC NULLS FIRST
LIMIT 5
