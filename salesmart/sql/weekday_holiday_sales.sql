-- needs: clean_sales
SELECT d.day_name, d.is_weekend, d.is_holiday,
       CAST(sum(s.final_amount) AS DOUBLE) AS total_sales, count(*) AS total_orders,
       CAST(sign(sum(s.final_amount))
            * ((2 * abs(CAST(sum(s.final_amount) * 100 AS HUGEINT)) + count(s.final_amount))
               // (2 * count(s.final_amount))) AS DOUBLE) / 100 AS avg_order_value
FROM clean_sales AS s
JOIN date_dim AS d ON s.sale_date = d.full_date
GROUP BY d.day_name, d.is_weekend, d.is_holiday
