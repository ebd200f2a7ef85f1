-- needs: clean_sales
SELECT store_id, count(*) AS first_time_buyers, count(*) FILTER (WHERE returned) AS returning_buyers,
       count(*) FILTER (WHERE returned) / count(*) AS retention_rate
FROM (
    SELECT f.store_id, f.customer_id,
           EXISTS (SELECT 1 FROM clean_sales AS s WHERE s.store_id = f.store_id AND s.customer_id = f.customer_id
                   AND s.sale_date BETWEEN f.first_day + 1 AND f.first_day + 90) AS returned
    FROM (SELECT store_id, customer_id, min(sale_date) AS first_day FROM clean_sales
          WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY store_id, customer_id) AS f
) AS buyers
GROUP BY store_id
