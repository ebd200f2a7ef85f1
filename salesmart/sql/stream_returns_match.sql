-- needs: stream_sales_dedup
SELECT r.return_id, r.sale_id, r.return_status, r.refund_amount, s.sale_date, s.final_amount,
       CAST(date_diff('day', s.sale_date, r.return_date) AS INTEGER) AS days_to_return
FROM (SELECT DISTINCT * FROM sale_returns) AS r
JOIN stream_sales_dedup AS s ON r.sale_id = s.sale_id
WHERE r.return_date IS NOT NULL
  AND date_diff('day', s.sale_date, r.return_date) BETWEEN 0 AND 90
