-- needs: monthly_summary
SELECT year, month, CAST(rev AS DOUBLE) AS monthly_revenue,
       CAST(sum(rev) OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM (
    SELECT year, month, sum(CAST(total_sales AS DECIMAL(38,2))) AS rev
    FROM monthly_summary
    GROUP BY year, month
) AS per_month
