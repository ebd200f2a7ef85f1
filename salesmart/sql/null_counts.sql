SELECT 'sales_transactions' AS table_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL) AS null_count FROM sales_transactions
UNION ALL SELECT 'sales_transactions', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM sales_transactions
UNION ALL SELECT 'sales_transactions', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM sales_transactions
UNION ALL SELECT 'sales_transactions', 'final_amount', count(*) FILTER (WHERE final_amount IS NULL) FROM sales_transactions
UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
UNION ALL SELECT 'customers', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM customers
UNION ALL SELECT 'customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM customers
UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM products
UNION ALL SELECT 'products', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM products
UNION ALL SELECT 'stores', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM stores
UNION ALL SELECT 'stores', 'store_name', count(*) FILTER (WHERE store_name IS NULL) FROM stores
UNION ALL SELECT 'regions', 'region_id', count(*) FILTER (WHERE region_id IS NULL) FROM regions
UNION ALL SELECT 'regions', 'region_name', count(*) FILTER (WHERE region_name IS NULL) FROM regions
UNION ALL SELECT 'sale_returns', 'return_id', count(*) FILTER (WHERE return_id IS NULL) FROM sale_returns
UNION ALL SELECT 'sale_returns', 'sale_id', count(*) FILTER (WHERE sale_id IS NULL) FROM sale_returns
UNION ALL SELECT 'date_dim', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM date_dim
UNION ALL SELECT 'date_dim', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM date_dim
UNION ALL SELECT 'promotions', 'promo_id', count(*) FILTER (WHERE promo_id IS NULL) FROM promotions
