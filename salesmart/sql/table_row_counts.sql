-- needs: enrich_sales, clean_customers, clean_products, clean_stores, clean_regions, clean_returns, monthly_summary, product_summary, segment_summary, store_summary, payment_summary
SELECT 'bronze' AS layer, 'sales_transactions' AS table_name, count(*) AS row_count FROM sales_transactions
UNION ALL SELECT 'bronze', 'customers', count(*) FROM customers
UNION ALL SELECT 'bronze', 'products', count(*) FROM products
UNION ALL SELECT 'bronze', 'stores', count(*) FROM stores
UNION ALL SELECT 'bronze', 'regions', count(*) FROM regions
UNION ALL SELECT 'bronze', 'promotions', count(*) FROM promotions
UNION ALL SELECT 'bronze', 'sale_returns', count(*) FROM sale_returns
UNION ALL SELECT 'bronze', 'date_dim', count(*) FROM date_dim
UNION ALL SELECT 'bronze', 'raw_sales_feed', count(*) FROM raw_sales_feed
UNION ALL SELECT 'silver', 'sales', count(*) FROM enrich_sales
UNION ALL SELECT 'silver', 'customers', count(*) FROM clean_customers
UNION ALL SELECT 'silver', 'products', count(*) FROM clean_products
UNION ALL SELECT 'silver', 'stores', count(*) FROM clean_stores
UNION ALL SELECT 'silver', 'regions', count(*) FROM clean_regions
UNION ALL SELECT 'silver', 'returns', count(*) FROM clean_returns
UNION ALL SELECT 'silver', 'date_dim', count(*) FROM date_dim
UNION ALL SELECT 'gold', 'monthly_summary', count(*) FROM monthly_summary
UNION ALL SELECT 'gold', 'product_summary', count(*) FROM product_summary
UNION ALL SELECT 'gold', 'segment_summary', count(*) FROM segment_summary
UNION ALL SELECT 'gold', 'store_summary', count(*) FROM store_summary
UNION ALL SELECT 'gold', 'payment_summary', count(*) FROM payment_summary
