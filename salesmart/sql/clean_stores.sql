SELECT store_id, store_name, region_id AS store_region_id, city AS store_city,
       state AS store_state, store_type, opening_date
FROM (
    SELECT * FROM stores
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY store_name NULLS LAST, region_id NULLS LAST, city NULLS LAST, state NULLS LAST,
                 store_type NULLS LAST, opening_date NULLS LAST) = 1
) AS survivor
WHERE store_name IS NOT NULL
