-- needs: clean_sales
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(DISTINCT m.customer_id) AS active_customers,
       any_value(z.cohort_size) AS cohort_size
FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month
      FROM clean_sales WHERE sale_date IS NOT NULL) AS m
JOIN (SELECT customer_id, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort_month
      FROM clean_sales WHERE sale_date IS NOT NULL GROUP BY customer_id) AS c ON m.customer_id = c.customer_id
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
          SELECT customer_id, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort_month
          FROM clean_sales WHERE sale_date IS NOT NULL GROUP BY customer_id) GROUP BY cohort_month) AS z
    ON z.cohort_month = c.cohort_month
GROUP BY 1, 2
