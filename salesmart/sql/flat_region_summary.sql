-- needs: clean_flat_sales
SELECT region, CAST(sum(amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_sales,
       CAST(sum(commission) AS DECIMAL(38,8)) AS total_commission,
       count(*) AS count
FROM clean_flat_sales
GROUP BY region
ORDER BY region
