-- needs: clean_sales, clean_products
SELECT s.product_id, any_value(p.product_unit_price) AS list_price, count(*) AS sales,
       count(*) FILTER (WHERE s.sale_unit_price <> p.product_unit_price) AS mismatched_sales,
       min(s.sale_unit_price) FILTER (WHERE s.sale_unit_price <> p.product_unit_price) AS min_charged,
       max(s.sale_unit_price) FILTER (WHERE s.sale_unit_price <> p.product_unit_price) AS max_charged
FROM clean_sales AS s
JOIN clean_products AS p ON s.product_id = p.product_id
GROUP BY s.product_id
HAVING count(*) FILTER (WHERE s.sale_unit_price <> p.product_unit_price) > 0
