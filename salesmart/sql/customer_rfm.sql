-- needs: clean_sales
SELECT customer_id, max(sale_date) AS last_purchase,
       CAST(date_diff('day', max(sale_date), (SELECT max(sale_date) FROM clean_sales)) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(final_amount) AS DECIMAL(28,2)) AS monetary
FROM clean_sales
GROUP BY customer_id
