-- needs: clean_sales_curated, clean_customers_curated, clean_products_curated, clean_stores
SELECT s.sale_id, s.sale_date, s.year, s.month, s.day, s.quarter, s.customer_id, c.full_name,
       c.segment, c.city, c.state, s.product_id, p.product_name, p.category, p.sub_category,
       p.brand, s.store_id, st.store_name, st.store_type, c.region_id, r.region_name, r.zone,
       s.quantity, s.unit_price, s.discount_amount, s.tax_amount, s.final_amount, s.profit,
       pr.promo_name, pr.discount_percent, s.payment_method, s.sale_status
FROM clean_sales_curated AS s
LEFT JOIN clean_customers_curated AS c ON s.customer_id = c.customer_id
LEFT JOIN clean_products_curated AS p ON s.product_id = p.product_id
LEFT JOIN clean_stores AS st ON s.store_id = st.store_id
LEFT JOIN regions AS r ON c.region_id = r.region_id
LEFT JOIN promotions AS pr ON s.promo_id = pr.promo_id
