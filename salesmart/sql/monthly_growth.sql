-- needs: monthly_summary
SELECT c.region_name, c.year, c.month, CAST(c.sales AS DOUBLE) AS total_sales, CAST(p.sales AS DOUBLE) AS prev_sales,
       CASE WHEN p.sales <> 0 THEN
           CAST(sign(c.sales - p.sales) * sign(p.sales)
                * ((2 * abs(CAST((c.sales - p.sales) * 100 AS HUGEINT)) * 10000 + abs(CAST(p.sales * 100 AS HUGEINT)))
                   // (2 * abs(CAST(p.sales * 100 AS HUGEINT)))) AS DOUBLE) / 100
       END AS growth_pct
FROM (
    SELECT region_name, year, month, year * 12 + month - 1 AS idx, sum(CAST(total_sales AS DECIMAL(38,2))) AS sales
    FROM monthly_summary WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
) AS c
LEFT JOIN (
    SELECT region_name, year * 12 + month - 1 AS idx, sum(CAST(total_sales AS DECIMAL(38,2))) AS sales
    FROM monthly_summary WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2
) AS p ON c.region_name IS NOT DISTINCT FROM p.region_name AND c.idx = p.idx + 1
