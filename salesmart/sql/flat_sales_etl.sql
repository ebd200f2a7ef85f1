-- needs: clean_flat_sales, flat_region_summary
SELECT 'clean_csv' AS table_name, count(*) AS row_count FROM clean_flat_sales
UNION ALL SELECT 'clean_parquet', count(*) FROM clean_flat_sales
UNION ALL SELECT 'region_summary_csv', count(*) FROM flat_region_summary
