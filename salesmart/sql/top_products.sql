-- needs: product_summary
SELECT product_name, product_category, brand, total_units_sold, total_revenue, profit_margin_pct
FROM product_summary
ORDER BY total_revenue DESC, product_id ASC NULLS FIRST
LIMIT 10
