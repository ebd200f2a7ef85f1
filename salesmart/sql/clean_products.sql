SELECT product_id, product_name, category AS product_category, sub_category, brand,
       unit_price AS product_unit_price, cost_price
FROM (
    SELECT * FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST,
                 brand NULLS LAST, unit_price NULLS LAST, cost_price NULLS LAST) = 1
) AS survivor
WHERE unit_price IS NOT NULL AND unit_price > 0
