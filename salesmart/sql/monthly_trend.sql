-- needs: monthly_summary
SELECT year, month,
       CAST(sum(CAST(total_sales AS DECIMAL(38,2))) AS DOUBLE) AS monthly_revenue,
       CAST(sum(total_orders) AS BIGINT) AS monthly_orders,
       CAST(sum(CAST(total_profit AS DECIMAL(38,2))) AS DOUBLE) AS monthly_profit
FROM monthly_summary
GROUP BY year, month
