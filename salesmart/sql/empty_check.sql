SELECT 'sales_transactions' AS table_name, count(*) = 0 AS is_empty FROM sales_transactions
UNION ALL SELECT 'customers', count(*) = 0 FROM customers
UNION ALL SELECT 'products', count(*) = 0 FROM products
UNION ALL SELECT 'stores', count(*) = 0 FROM stores
UNION ALL SELECT 'regions', count(*) = 0 FROM regions
UNION ALL SELECT 'sale_returns', count(*) = 0 FROM sale_returns
UNION ALL SELECT 'date_dim', count(*) = 0 FROM date_dim
UNION ALL SELECT 'promotions', count(*) = 0 FROM promotions
UNION ALL SELECT 'raw_sales_feed', count(*) = 0 FROM raw_sales_feed
