-- needs: clean_sales
SELECT sale_id, discount_percent,
       CAST(discount_cents AS DECIMAL(38,0)) * 0.01 AS discount_amount,
       CAST(tax_cents AS DECIMAL(38,0)) * 0.01 AS tax_amount,
       CAST(gross_cents - discount_cents + tax_cents AS DECIMAL(38,0)) * 0.01 AS final_amount
FROM (
    SELECT sale_id, discount_percent, gross_cents, discount_cents,
           sign(gross_cents - discount_cents)
           * ((2 * abs(gross_cents - discount_cents) * 18 + 100) // 200) AS tax_cents
    FROM (
        SELECT sale_id, discount_percent, gross_cents,
               sign(gross_cents) * ((2 * abs(gross_cents) * discount_percent + 100) // 200) AS discount_cents
        FROM (
            SELECT s.sale_id, coalesce(p.discount_percent, 0) AS discount_percent,
                   CAST(s.sale_unit_price * 100 AS HUGEINT) * s.quantity AS gross_cents
            FROM clean_sales AS s
            LEFT JOIN promotions AS p ON s.promo_id = p.promo_id
        )
    )
)
