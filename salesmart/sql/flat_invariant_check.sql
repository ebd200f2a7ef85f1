-- needs: clean_flat_sales
SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(region IS NOT NULL AND amount IS NOT NULL AND amount > 0, false)) AS violations
FROM clean_flat_sales
