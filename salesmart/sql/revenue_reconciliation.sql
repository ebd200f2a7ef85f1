-- needs: clean_sales, clean_customers, clean_products, clean_stores, clean_regions, clean_promotions, enrich_sales
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(sum(raw) AS DECIMAL(28,2)) AS raw_amount,
       CAST(sum(raw) - sum(version) AS DECIMAL(28,2)) AS repeated_amount,
       CAST(sum(version) - sum(latest) AS DECIMAL(28,2)) AS superseded_amount,
       CAST(sum(latest) - sum(clean) AS DECIMAL(28,2)) AS rejected_amount,
       CAST(sum(clean) AS DECIMAL(28,2)) AS clean_amount,
       CAST(sum(gold) - sum(clean) AS DECIMAL(28,2)) AS fanout_amount,
       CAST(sum(gold) AS DECIMAL(28,2)) AS gold_amount
FROM (
    SELECT year(sale_date) AS year, month(sale_date) AS month, coalesce(final_amount, 0) AS raw, 0 AS version, 0 AS latest, 0 AS clean, 0 AS gold
    FROM sales_transactions
    UNION ALL
    SELECT year(sale_date), month(sale_date), 0, coalesce(final_amount, 0), 0, 0, 0 FROM (SELECT DISTINCT * FROM sales_transactions)
    UNION ALL
    SELECT year(sale_date), month(sale_date), 0, 0, coalesce(final_amount, 0), 0, 0
    FROM (SELECT * FROM sales_transactions QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingest_ts DESC) = 1)
    UNION ALL
    SELECT year, month, 0, 0, 0, final_amount, 0 FROM clean_sales
    UNION ALL
    SELECT year, month, 0, 0, 0, 0, final_amount FROM enrich_sales
) AS amounts
GROUP BY year, month
