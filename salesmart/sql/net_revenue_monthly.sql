-- needs: clean_sales, clean_returns
SELECT coalesce(g.year, r.year) AS year, coalesce(g.month, r.month) AS month,
       CAST(coalesce(g.gross, 0) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(coalesce(r.refunds, 0) AS DECIMAL(28,2)) AS refunds,
       CAST(coalesce(g.gross, 0) - coalesce(r.refunds, 0) AS DECIMAL(28,2)) AS net_revenue
FROM (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, sum(final_amount) AS gross
    FROM clean_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
) AS g
FULL OUTER JOIN (
    SELECT CAST(year(return_date) AS INTEGER) AS year, CAST(month(return_date) AS INTEGER) AS month, sum(refund_amount) AS refunds
    FROM clean_returns WHERE return_date IS NOT NULL GROUP BY 1, 2
) AS r ON g.year = r.year AND g.month = r.month
