SELECT customer_id, first_name, last_name, email, phone, gender, age, city, state, region_id, segment,
       registration_date, is_active, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM (
    SELECT *, lag(ROW(customer_id, first_name, last_name, email, phone, gender, age, city, state, region_id,
                      segment, registration_date, is_active))
                  OVER (PARTITION BY customer_id ORDER BY updated_at) AS prev
    FROM (SELECT DISTINCT * FROM customers)
)
WHERE prev IS NULL
   OR prev IS DISTINCT FROM ROW(customer_id, first_name, last_name, email, phone, gender, age, city, state,
                                region_id, segment, registration_date, is_active)
