-- needs: enrich_sales_curated, clean_customers_curated, clean_products_curated, clean_stores, clean_returns
SELECT 'sales' AS table_name, count(*) AS row_count FROM enrich_sales_curated
UNION ALL SELECT 'customers', count(*) FROM clean_customers_curated
UNION ALL SELECT 'products', count(*) FROM clean_products_curated
UNION ALL SELECT 'stores', count(*) FROM clean_stores
UNION ALL SELECT 'returns', count(*) FROM clean_returns
UNION ALL SELECT 'regions', count(*) FROM regions
UNION ALL SELECT 'promotions', count(*) FROM promotions
UNION ALL SELECT 'date_dim', count(*) FROM date_dim
