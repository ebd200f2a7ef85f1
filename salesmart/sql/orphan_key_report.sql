SELECT 'sales_transactions' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       count(c.customer_id) AS child_rows,
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM sales_transactions AS c
UNION ALL
SELECT 'sales_transactions', 'product_id', 'products', count(c.product_id),
       count(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
       count(DISTINCT c.product_id) FILTER (WHERE c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
FROM sales_transactions AS c
UNION ALL
SELECT 'sales_transactions', 'store_id', 'stores', count(c.store_id),
       count(*) FILTER (WHERE c.store_id IS NOT NULL AND c.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)),
       count(DISTINCT c.store_id) FILTER (WHERE c.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
FROM sales_transactions AS c
UNION ALL
SELECT 'sales_transactions', 'promo_id', 'promotions', count(c.promo_id),
       count(*) FILTER (WHERE c.promo_id IS NOT NULL AND c.promo_id NOT IN (SELECT promo_id FROM promotions WHERE promo_id IS NOT NULL)),
       count(DISTINCT c.promo_id) FILTER (WHERE c.promo_id NOT IN (SELECT promo_id FROM promotions WHERE promo_id IS NOT NULL))
FROM sales_transactions AS c
UNION ALL
SELECT 'customers', 'region_id', 'regions', count(c.region_id),
       count(*) FILTER (WHERE c.region_id IS NOT NULL AND c.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)),
       count(DISTINCT c.region_id) FILTER (WHERE c.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL))
FROM customers AS c
UNION ALL
SELECT 'stores', 'region_id', 'regions', count(c.region_id),
       count(*) FILTER (WHERE c.region_id IS NOT NULL AND c.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)),
       count(DISTINCT c.region_id) FILTER (WHERE c.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL))
FROM stores AS c
UNION ALL
SELECT 'sale_returns', 'sale_id', 'sales_transactions', count(c.sale_id),
       count(*) FILTER (WHERE c.sale_id IS NOT NULL AND c.sale_id NOT IN (SELECT sale_id FROM sales_transactions WHERE sale_id IS NOT NULL)),
       count(DISTINCT c.sale_id) FILTER (WHERE c.sale_id NOT IN (SELECT sale_id FROM sales_transactions WHERE sale_id IS NOT NULL))
FROM sale_returns AS c
UNION ALL
SELECT 'sale_returns', 'customer_id', 'customers', count(c.customer_id),
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)),
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
FROM sale_returns AS c
UNION ALL
SELECT 'sale_returns', 'product_id', 'products', count(c.product_id),
       count(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
       count(DISTINCT c.product_id) FILTER (WHERE c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
FROM sale_returns AS c
