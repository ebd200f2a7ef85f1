-- needs: monthly_summary, product_summary, segment_summary, store_summary, payment_summary
SELECT 'monthly_summary' AS table_name, count(*) AS row_count FROM monthly_summary
UNION ALL SELECT 'product_summary', count(*) FROM product_summary
UNION ALL SELECT 'segment_summary', count(*) FROM segment_summary
UNION ALL SELECT 'store_summary', count(*) FROM store_summary
UNION ALL SELECT 'payment_summary', count(*) FROM payment_summary
