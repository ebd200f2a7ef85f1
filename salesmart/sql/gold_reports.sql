-- needs: top_regions, top_products, monthly_trend, segment_performance, top_stores, payment_breakdown_fanout, payment_breakdown, running_revenue, top_category_per_region
SELECT 'top_regions' AS table_name, count(*) AS row_count FROM top_regions
UNION ALL SELECT 'top_products', count(*) FROM top_products
UNION ALL SELECT 'monthly_trend', count(*) FROM monthly_trend
UNION ALL SELECT 'segment_performance', count(*) FROM segment_performance
UNION ALL SELECT 'top_stores', count(*) FROM top_stores
UNION ALL SELECT 'payment_breakdown_fanout', count(*) FROM payment_breakdown_fanout
UNION ALL SELECT 'payment_breakdown', count(*) FROM payment_breakdown
UNION ALL SELECT 'running_revenue', count(*) FROM running_revenue
UNION ALL SELECT 'top_category_per_region', count(*) FROM top_category_per_region
