-- needs: flat_feed_scan
SELECT (SELECT count(*) FROM flat_feed_scan) AS rows_read,
       count(*) AS rows_distinct,
       count(*) FILTER (WHERE complete) AS rows_complete,
       count(*) FILTER (WHERE complete AND amt IS NOT NULL AND dte IS NOT NULL) AS rows_parsed,
       count(*) FILTER (WHERE complete AND amt IS NOT NULL AND dte IS NOT NULL AND amt > 0) AS rows_kept
FROM (
    SELECT sale_id IS NOT NULL AND region IS NOT NULL AND amount IS NOT NULL AND sale_date IS NOT NULL AS complete,
           CASE WHEN regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
                THEN TRY_CAST(trim(amount) AS DECIMAL(24,6)) END AS amt,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(TRY_STRPTIME(sale_date, '%Y-%m-%d') AS DATE) END AS dte
    FROM (SELECT DISTINCT * FROM flat_feed_scan) AS d
) AS staged
