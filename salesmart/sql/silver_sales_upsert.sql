-- needs: enrich_sales
SELECT * FROM enrich_sales
