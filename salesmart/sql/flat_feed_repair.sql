-- needs: flat_feed_scan, clean_regions
SELECT sale_id, region, amount, sale_date, customer_name,
       CASE WHEN outcome = 'accepted' THEN value END AS amount_value,
       CASE WHEN outcome = 'accepted' THEN day END AS sale_day,
       CASE WHEN outcome = 'accepted' THEN (
           SELECT min_by(r.region_name, r.region_id) FROM clean_regions AS r WHERE lower(trim(r.region_name)) = lower(trim(region))
       ) END AS region_name,
       outcome
FROM (
    SELECT *, CASE WHEN sale_id IS NULL OR region IS NULL OR amount IS NULL OR sale_date IS NULL THEN 'incomplete'
                   WHEN NOT regexp_full_match(trim(sale_id), '[+-]?[0-9]+') THEN 'bad_id'
                   WHEN value IS NULL THEN 'bad_amount'
                   WHEN day IS NULL THEN 'bad_date'
                   WHEN value <= 0 THEN 'non_positive'
                   ELSE 'accepted' END AS outcome
    FROM (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]+)?')
                THEN TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(24,6)) END AS value,
           CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(sale_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date), '%d/%m/%Y') AS DATE) END AS day
    FROM flat_feed_scan
    ) AS parsed
) AS judged
