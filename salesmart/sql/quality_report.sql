SELECT table_name, total_rows, distinct_rows, null_values, total_rows - distinct_keys AS duplicate_keys,
       CASE WHEN total_rows = 0 OR null_values > 0 THEN 'FAIL'
            WHEN total_rows - distinct_keys > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM (
    SELECT 'sales_transactions' AS table_name, count(*) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS distinct_rows,
           CAST(count(*) FILTER (WHERE sale_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL)
                + count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE final_amount IS NULL) AS BIGINT) AS null_values,
           count(DISTINCT sale_id) + coalesce(max(CASE WHEN sale_id IS NULL THEN 1 ELSE 0 END), 0) AS distinct_keys
    FROM sales_transactions
    UNION ALL
    SELECT 'customers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)),
           count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE first_name IS NULL) + count(*) FILTER (WHERE email IS NULL),
           count(DISTINCT customer_id) + coalesce(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM customers
    UNION ALL
    SELECT 'products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
           count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE product_name IS NULL) + count(*) FILTER (WHERE unit_price IS NULL),
           count(DISTINCT product_id) + coalesce(max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM products
    UNION ALL
    SELECT 'stores', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)),
           count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE store_name IS NULL),
           count(DISTINCT store_id) + coalesce(max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM stores
    UNION ALL
    SELECT 'regions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM regions)),
           count(*) FILTER (WHERE region_id IS NULL) + count(*) FILTER (WHERE region_name IS NULL),
           count(DISTINCT region_id) + coalesce(max(CASE WHEN region_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM regions
    UNION ALL
    SELECT 'sale_returns', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_returns)),
           count(*) FILTER (WHERE return_id IS NULL) + count(*) FILTER (WHERE sale_id IS NULL),
           count(DISTINCT return_id) + coalesce(max(CASE WHEN return_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM sale_returns
    UNION ALL
    SELECT 'date_dim', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM date_dim)),
           count(*) FILTER (WHERE date_id IS NULL) + count(*) FILTER (WHERE full_date IS NULL),
           count(DISTINCT date_id) + coalesce(max(CASE WHEN date_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM date_dim
    UNION ALL
    SELECT 'promotions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM promotions)),
           count(*) FILTER (WHERE promo_id IS NULL),
           count(DISTINCT promo_id) + coalesce(max(CASE WHEN promo_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM promotions
) AS t
