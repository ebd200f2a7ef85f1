-- needs: enrich_sales
SELECT year, month, count(*) AS row_count FROM enrich_sales GROUP BY year, month
