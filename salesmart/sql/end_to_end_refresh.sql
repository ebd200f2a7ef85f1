-- needs: bronze_to_silver, silver_to_gold, gold_reports
SELECT 'silver' AS layer, table_name, row_count FROM bronze_to_silver
UNION ALL SELECT 'gold', table_name, row_count FROM silver_to_gold
UNION ALL SELECT 'report', table_name, row_count FROM gold_reports
