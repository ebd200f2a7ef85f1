-- needs: clean_sales, clean_products
SELECT product_category, from_date, to_date, promotions, count(s.sale_id) AS orders,
       CAST(coalesce(sum(s.final_amount), 0) AS DECIMAL(28,2)) AS total_sales,
       CAST(coalesce(sum(s.discount_amount), 0) AS DECIMAL(28,2)) AS total_discount
FROM (
    SELECT product_category, min(day) AS from_date, max(day) AS to_date, CAST(len(running) AS INTEGER) AS promotions
    FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY product_category, running ORDER BY day) AS INTEGER) AS run
        FROM (
            SELECT product_category, day, list(promotion ORDER BY promotion) AS running
            FROM (
                SELECT DISTINCT c.product_category, p.promotion,
                       CAST(unnest(generate_series(p.start_date, p.stop, INTERVAL 1 DAY)) AS DATE) AS day
                FROM (SELECT *, row_number() OVER () AS promotion,
                             least(end_date, (SELECT max(sale_date) FROM clean_sales)) AS stop FROM promotions) AS p
                JOIN clean_products AS c ON p.category = 'All' OR p.category = c.product_category
                WHERE c.product_category IS NOT NULL AND p.start_date <= p.stop
            ) AS days
            GROUP BY product_category, day
        ) AS covered
        WHERE len(running) >= 2
    ) AS numbered
    GROUP BY product_category, running, run
) AS runs
LEFT JOIN (SELECT s.*, c.product_category AS category FROM clean_sales AS s JOIN clean_products AS c USING (product_id)) AS s
    ON s.category = runs.product_category AND s.sale_date BETWEEN runs.from_date AND runs.to_date
GROUP BY product_category, from_date, to_date, promotions
