-- needs: clean_sales
SELECT store_id, sale_date, CAST(s AS DOUBLE) AS daily_sales, n AS daily_orders,
       CAST(round(sum(s) OVER (PARTITION BY store_id ORDER BY sale_date
                               RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7, 2) AS DOUBLE) AS moving_avg_7d
FROM (
    SELECT g.store_id, CAST(g.d AS DATE) AS sale_date, coalesce(a.s, 0) AS s, coalesce(a.n, 0) AS n
    FROM (
        SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS d
        FROM clean_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY store_id
    ) AS g
    LEFT JOIN (
        SELECT store_id, sale_date, sum(final_amount) AS s, count(*) AS n
        FROM clean_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY store_id, sale_date
    ) AS a ON g.store_id = a.store_id AND CAST(g.d AS DATE) = a.sale_date
)
