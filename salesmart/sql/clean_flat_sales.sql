-- needs: flat_feed_scan
SELECT sale_id, region, amount, sale_date, customer_name,
       CAST(amount * 0.05 AS DECIMAL(28,8)) AS commission,
       CAST(amount * 0.18 AS DECIMAL(28,8)) AS tax,
       CAST(amount + amount * 0.18 AS DECIMAL(28,8)) AS final_amount,
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       CASE WHEN amount > 50000 THEN 'High' WHEN amount >= 20000 THEN 'Medium' ELSE 'Low' END AS category
FROM (
    SELECT CAST(sale_id AS BIGINT) AS sale_id, region,
           CASE WHEN regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
                THEN TRY_CAST(trim(amount) AS DECIMAL(24,6)) END AS amount,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(TRY_STRPTIME(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           customer_name
    FROM (SELECT DISTINCT * FROM flat_feed_scan) AS d
    WHERE sale_id IS NOT NULL AND region IS NOT NULL AND amount IS NOT NULL AND sale_date IS NOT NULL
) AS parsed
WHERE sale_id IS NOT NULL AND amount IS NOT NULL AND sale_date IS NOT NULL AND amount > 0
