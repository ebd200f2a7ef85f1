SELECT sale_id, customer_id, product_id, store_id, promo_id, quantity,
       unit_price AS sale_unit_price, discount_amount, tax_amount, final_amount,
       sale_date, payment_method, sale_status,
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       CAST(day(sale_date) AS INTEGER) AS day,
       CASE WHEN month(sale_date) BETWEEN 1 AND 3 THEN 'Q1'
            WHEN month(sale_date) BETWEEN 4 AND 6 THEN 'Q2'
            WHEN month(sale_date) BETWEEN 7 AND 9 THEN 'Q3'
            ELSE 'Q4' END AS quarter,
       CAST(final_amount - tax_amount AS DECIMAL(18,2)) AS profit
FROM (
    SELECT * FROM sales_transactions
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingest_ts DESC) = 1
) AS latest
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND final_amount IS NOT NULL
  AND final_amount > 0 AND sale_status = 'Completed'
