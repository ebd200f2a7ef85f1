-- needs: clean_returns
SELECT return_reason, CAST(year(return_date) AS INTEGER) AS year, CAST(month(return_date) AS INTEGER) AS month,
       count(*) AS returns, CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(28,2)) AS refund_total
FROM clean_returns
GROUP BY 1, 2, 3
