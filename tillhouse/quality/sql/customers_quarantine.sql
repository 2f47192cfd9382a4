WITH bronze_customers AS (FROM landed_customers)
SELECT
    customer_id, customer_name, email, phone, gender, date_of_birth, city, state, registration_date, loyalty_points,
    status, ingest_timestamp,
    CASE
        WHEN version_place > 1 THEN 'superseded'
        WHEN coalesce(email, '') = '' THEN 'missing_email'
        ELSE 'invalid_email'
    END AS reason,
    accepted AND bool_or(version_place = 1 AND NOT accepted) OVER (PARTITION BY customer_id) AS could_restore
FROM ${valued_customers}
QUALIFY version_place > 1 OR NOT accepted
