SELECT return_id, sale_id, customer_id, product_id, return_date, return_reason,
       refund_amount, return_status
FROM (
    SELECT * FROM sale_returns
    QUALIFY row_number() OVER (
        PARTITION BY return_id
        ORDER BY sale_id NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
                 return_date NULLS LAST, return_reason NULLS LAST, refund_amount NULLS LAST,
                 return_status NULLS LAST) = 1
) AS survivor
WHERE sale_id IS NOT NULL AND return_status = 'Approved'
