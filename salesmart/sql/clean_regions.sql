SELECT region_id, region_name, country, zone
FROM regions
QUALIFY row_number() OVER (
    PARTITION BY region_id
    ORDER BY region_name NULLS LAST, country NULLS LAST, zone NULLS LAST) = 1
