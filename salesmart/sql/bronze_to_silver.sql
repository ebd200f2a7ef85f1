-- needs: enrich_sales, clean_customers, clean_products, clean_stores, clean_regions, clean_returns
SELECT 'sales' AS table_name, count(*) AS row_count FROM enrich_sales
UNION ALL SELECT 'customers', count(*) FROM clean_customers
UNION ALL SELECT 'products', count(*) FROM clean_products
UNION ALL SELECT 'stores', count(*) FROM clean_stores
UNION ALL SELECT 'regions', count(*) FROM clean_regions
UNION ALL SELECT 'returns', count(*) FROM clean_returns
UNION ALL SELECT 'date_dim', count(*) FROM date_dim
