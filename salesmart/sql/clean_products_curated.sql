SELECT product_id, product_name, category, sub_category, brand, unit_price, cost_price,
       CAST(sign((unit_price - cost_price) * 10000) * sign(unit_price)
            * ((2 * abs(CAST((unit_price - cost_price) * 100 AS HUGEINT)) * 10000
                + abs(CAST(unit_price * 100 AS HUGEINT)))
               // (2 * abs(CAST(unit_price * 100 AS HUGEINT)))) AS DOUBLE) / 100 AS margin_pct
FROM (
    SELECT * FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST,
                 brand NULLS LAST, unit_price NULLS LAST, cost_price NULLS LAST) = 1
) AS survivor
WHERE unit_price IS NOT NULL AND unit_price > 0
