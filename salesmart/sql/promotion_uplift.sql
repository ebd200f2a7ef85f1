-- needs: clean_sales, clean_products
SELECT promo_id, promo_name, discount_percent, start_date, end_date, category, days,
       CAST(promo_sales AS DECIMAL(28,2)) AS promo_sales, CAST(baseline_sales AS DECIMAL(28,2)) AS baseline_sales,
       CASE WHEN days > 0 AND baseline_sales > 0
            THEN (CAST(promo_sales AS DOUBLE) / days - CAST(baseline_sales AS DOUBLE) / 28) / (CAST(baseline_sales AS DOUBLE) / 28) * 100
       END AS uplift_pct
FROM (
    SELECT p.*, greatest(coalesce(p.stop - p.start_date + 1, 0), 0) AS days,
           coalesce((SELECT sum(s.final_amount) FROM clean_sales AS s LEFT JOIN clean_products AS c ON s.product_id = c.product_id
                     WHERE s.sale_date BETWEEN p.start_date AND p.stop
                       AND (p.category = 'All' OR c.product_category = p.category)), 0) AS promo_sales,
           coalesce((SELECT sum(s.final_amount) FROM clean_sales AS s LEFT JOIN clean_products AS c ON s.product_id = c.product_id
                     WHERE s.sale_date BETWEEN p.start_date - 28 AND p.start_date - 1
                       AND (p.category = 'All' OR c.product_category = p.category)), 0) AS baseline_sales
    FROM (SELECT *, least(end_date, (SELECT max(sale_date) FROM clean_sales)) AS stop FROM promotions) AS p
) AS sums
