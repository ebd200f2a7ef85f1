SELECT 'duplicate_date' AS problem, full_date, count(*) AS rows
FROM date_dim GROUP BY full_date HAVING count(*) > 1
UNION ALL
SELECT 'wrong_attributes', full_date, count(*)
FROM date_dim
WHERE year IS DISTINCT FROM year(full_date)
   OR month IS DISTINCT FROM month(full_date)
   OR month_name IS DISTINCT FROM monthname(full_date)
   OR quarter IS DISTINCT FROM (CASE WHEN month(full_date) BETWEEN 1 AND 3 THEN 'Q1' WHEN month(full_date) BETWEEN 4 AND 6 THEN 'Q2'
                                     WHEN month(full_date) BETWEEN 7 AND 9 THEN 'Q3' ELSE 'Q4' END)
   OR day IS DISTINCT FROM day(full_date)
   OR day_name IS DISTINCT FROM dayname(full_date)
   OR week_number IS DISTINCT FROM weekofyear(full_date)
   OR is_weekend IS DISTINCT FROM (CASE WHEN isodow(full_date) IN (6, 7) THEN 'Y' ELSE 'N' END)
GROUP BY full_date
UNION ALL
SELECT 'missing_from_calendar', sale_date, count(*)
FROM sales_transactions
WHERE sale_date IS NOT NULL AND sale_date NOT IN (SELECT full_date FROM date_dim WHERE full_date IS NOT NULL)
GROUP BY sale_date
