-- needs: clean_sales
SELECT p.promo_id, p.promo_name,
       count(*) FILTER (WHERE coalesce(s.sale_date >= p.start_date AND (p.end_date IS NULL OR s.sale_date <= p.end_date), false)) AS in_window_orders,
       CAST(coalesce(sum(s.final_amount) FILTER (WHERE coalesce(s.sale_date >= p.start_date AND (p.end_date IS NULL OR s.sale_date <= p.end_date), false)), 0) AS DECIMAL(28,2)) AS in_window_sales,
       count(*) FILTER (WHERE NOT coalesce(s.sale_date >= p.start_date AND (p.end_date IS NULL OR s.sale_date <= p.end_date), false)) AS out_window_orders,
       CAST(coalesce(sum(s.final_amount) FILTER (WHERE NOT coalesce(s.sale_date >= p.start_date AND (p.end_date IS NULL OR s.sale_date <= p.end_date), false)), 0) AS DECIMAL(28,2)) AS out_window_sales
FROM clean_sales AS s
JOIN promotions AS p ON s.promo_id = p.promo_id
GROUP BY p.promo_id, p.promo_name
