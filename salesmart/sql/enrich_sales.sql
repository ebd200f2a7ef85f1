-- needs: clean_sales, clean_customers, clean_products, clean_stores, clean_regions, clean_promotions
SELECT s.promo_id, c.region_id, s.store_id, s.product_id, s.customer_id,
       s.sale_id, s.quantity, s.sale_unit_price, s.discount_amount, s.tax_amount, s.final_amount,
       s.sale_date, s.payment_method, s.sale_status, s.year, s.month, s.day, s.quarter, s.profit,
       c.full_name, c.email, c.phone, c.gender, c.age, c.customer_city, c.customer_state, c.segment,
       p.product_name, p.product_category, p.sub_category, p.brand, p.product_unit_price, p.cost_price,
       st.store_name, st.store_region_id, st.store_city, st.store_state, st.store_type, st.opening_date,
       r.region_name, r.country, r.zone,
       pr.promo_name, pr.promo_discount_pct, pr.start_date, pr.end_date, pr.promo_category
FROM clean_sales AS s
LEFT JOIN clean_customers AS c ON s.customer_id = c.customer_id
LEFT JOIN clean_products AS p ON s.product_id = p.product_id
LEFT JOIN clean_stores AS st ON s.store_id = st.store_id
LEFT JOIN clean_regions AS r ON c.region_id = r.region_id
LEFT JOIN clean_promotions AS pr ON s.promo_id = pr.promo_id
