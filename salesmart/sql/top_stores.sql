-- needs: store_summary
SELECT store_name, store_type, store_city, region_name, total_sales, total_orders, total_profit
FROM store_summary
ORDER BY total_sales DESC, store_id ASC NULLS FIRST, region_name ASC NULLS FIRST
LIMIT 5
