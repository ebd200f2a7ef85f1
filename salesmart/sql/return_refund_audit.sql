-- needs: clean_returns
SELECT return_id, sale_id, no_sale, other_customer, other_product, before_sale, over_refund
FROM (
    SELECT r.return_id, r.sale_id,
           s.sale_id IS NULL AS no_sale,
           s.sale_id IS NOT NULL AND coalesce(r.customer_id <> s.customer_id, false) AS other_customer,
           s.sale_id IS NOT NULL AND coalesce(r.product_id <> s.product_id, false) AS other_product,
           s.sale_id IS NOT NULL AND coalesce(r.return_date < s.sale_date, false) AS before_sale,
           s.sale_id IS NOT NULL AND coalesce(r.refund_amount > s.final_amount, false) AS over_refund
    FROM clean_returns AS r
    LEFT JOIN (
        SELECT * FROM sales_transactions
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingest_ts DESC) = 1
    ) AS s ON r.sale_id = s.sale_id
)
WHERE no_sale OR other_customer OR other_product OR before_sale OR over_refund
