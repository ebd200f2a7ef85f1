-- needs: clean_sales, clean_regions
SELECT s.sale_id, s.customer_id, s.sale_date, s.final_amount, c.updated_at AS valid_from, c.segment, c.city, c.state,
       c.region_id, c.is_active, r.region_name
FROM clean_sales AS s
LEFT JOIN (SELECT DISTINCT * FROM customers) AS c
  ON s.customer_id = c.customer_id AND CAST(c.updated_at AS DATE) <= s.sale_date
LEFT JOIN clean_regions AS r ON c.region_id = r.region_id
QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY c.updated_at DESC NULLS LAST) = 1
