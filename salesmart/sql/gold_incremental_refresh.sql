-- needs: monthly_summary, product_summary, segment_summary, store_summary, payment_summary
SELECT 'monthly_summary' AS table_name, count(*) AS row_count, CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders, coalesce(sum(CAST(total_sales AS DECIMAL(28,2))), 0)::DOUBLE AS total_sales FROM monthly_summary
UNION ALL
SELECT 'product_summary', count(*), CAST(coalesce(sum(total_orders), 0) AS BIGINT), coalesce(sum(CAST(total_revenue AS DECIMAL(28,2))), 0)::DOUBLE FROM product_summary
UNION ALL
SELECT 'segment_summary', count(*), CAST(coalesce(sum(total_orders), 0) AS BIGINT), coalesce(sum(CAST(total_sales AS DECIMAL(28,2))), 0)::DOUBLE FROM segment_summary
UNION ALL
SELECT 'store_summary', count(*), CAST(coalesce(sum(total_orders), 0) AS BIGINT), coalesce(sum(CAST(total_sales AS DECIMAL(28,2))), 0)::DOUBLE FROM store_summary
UNION ALL
SELECT 'payment_summary', count(*), CAST(coalesce(sum(total_orders), 0) AS BIGINT), coalesce(sum(CAST(total_sales AS DECIMAL(28,2))), 0)::DOUBLE FROM payment_summary
