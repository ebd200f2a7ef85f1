SELECT customer_id, first_name || ' ' || last_name AS full_name, email, phone, gender, age,
       city AS customer_city, state AS customer_state, region_id, segment
FROM (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
) AS latest
WHERE email IS NOT NULL AND is_active = 'Y'
