-- needs: clean_sales, clean_returns
SELECT s.customer_id, min(s.sale_date) AS first_purchase,
       CAST((year((SELECT max(sale_date) FROM clean_sales)) - year(min(s.sale_date))) * 12
            + month((SELECT max(sale_date) FROM clean_sales)) - month(min(s.sale_date)) AS INTEGER) AS tenure_months,
       CAST(sum(s.final_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(r.refund), 0) AS DECIMAL(28,2)) AS refunds,
       CAST(sum(s.final_amount) - coalesce(sum(r.refund), 0) AS DECIMAL(28,2)) AS net_value
FROM clean_sales AS s
LEFT JOIN (SELECT sale_id, sum(refund_amount) AS refund FROM clean_returns GROUP BY sale_id) AS r
    ON s.sale_id = r.sale_id
GROUP BY s.customer_id
