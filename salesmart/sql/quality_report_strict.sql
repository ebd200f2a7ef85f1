SELECT table_name, total_rows, null_values, total_rows - distinct_keys AS duplicate_keys,
       CASE WHEN null_values > 0 OR total_rows - distinct_keys > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (
    SELECT 'sales_transactions' AS table_name, count(*) AS total_rows,
           CAST(count(*) FILTER (WHERE sale_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL)
                + count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE final_amount IS NULL) AS BIGINT) AS null_values,
           count(DISTINCT sale_id) + coalesce(max(CASE WHEN sale_id IS NULL THEN 1 ELSE 0 END), 0) AS distinct_keys
    FROM sales_transactions
    UNION ALL
    SELECT 'customers', count(*),
           count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE first_name IS NULL) + count(*) FILTER (WHERE email IS NULL),
           count(DISTINCT customer_id) + coalesce(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM customers
    UNION ALL
    SELECT 'products', count(*),
           count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE product_name IS NULL) + count(*) FILTER (WHERE unit_price IS NULL),
           count(DISTINCT product_id) + coalesce(max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0)
    FROM products
) AS t
