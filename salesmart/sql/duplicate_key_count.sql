SELECT table_name, total_rows, distinct_keys, total_rows - distinct_keys AS duplicate_keys
FROM (
    SELECT 'sales_transactions' AS table_name, count(*) AS total_rows,
           count(DISTINCT sale_id) + max(CASE WHEN sale_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys
    FROM sales_transactions
    UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM customers
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM products
    UNION ALL SELECT 'stores', count(*), count(DISTINCT store_id) + max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) FROM stores
    UNION ALL SELECT 'regions', count(*), count(DISTINCT region_id) + max(CASE WHEN region_id IS NULL THEN 1 ELSE 0 END) FROM regions
    UNION ALL SELECT 'sale_returns', count(*), count(DISTINCT return_id) + max(CASE WHEN return_id IS NULL THEN 1 ELSE 0 END) FROM sale_returns
    UNION ALL SELECT 'date_dim', count(*), count(DISTINCT date_id) + max(CASE WHEN date_id IS NULL THEN 1 ELSE 0 END) FROM date_dim
    UNION ALL SELECT 'promotions', count(*), count(DISTINCT promo_id) + max(CASE WHEN promo_id IS NULL THEN 1 ELSE 0 END) FROM promotions
) AS t
