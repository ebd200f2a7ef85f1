-- needs: clean_sales
SELECT CAST(date_diff('day', b.first_day, d) + 1 AS BIGINT) AS date_id, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CASE WHEN month(d) BETWEEN 1 AND 3 THEN 'Q1' WHEN month(d) BETWEEN 4 AND 6 THEN 'Q2'
            WHEN month(d) BETWEEN 7 AND 9 THEN 'Q3' ELSE 'Q4' END AS quarter,
       CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_number,
       CASE WHEN isodow(d) IN (6, 7) THEN 'Y' ELSE 'N' END AS is_weekend,
       CASE WHEN CAST(d AS DATE) IN (SELECT full_date FROM date_dim WHERE is_holiday = 'Y') THEN 'Y' ELSE 'N' END AS is_holiday
FROM (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM clean_sales) AS b,
     generate_series(b.first_day, b.last_day, INTERVAL 1 DAY) AS g(d)
