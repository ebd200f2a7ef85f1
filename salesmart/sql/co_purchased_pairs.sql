-- needs: clean_sales
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count
FROM (SELECT DISTINCT customer_id, store_id, sale_date, product_id FROM clean_sales
      WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL) AS a
JOIN (SELECT DISTINCT customer_id, store_id, sale_date, product_id FROM clean_sales
      WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL) AS b
  ON a.customer_id = b.customer_id AND a.store_id = b.store_id AND a.sale_date = b.sale_date
 AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING count(*) >= 2
