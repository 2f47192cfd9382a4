WITH bronze_customers AS (FROM landed_customers)
SELECT
    customer_id, ingest_timestamp,
    c.gender AS raw_gender, clean_gender AS gender,
    c.date_of_birth AS raw_date_of_birth, clean_birth AS date_of_birth,
    c.registration_date AS raw_registration_date, clean_registration AS registration_date,
    c.loyalty_points AS raw_loyalty_points, clean_points AS loyalty_points,
    c.status AS raw_status, clean_status AS status,
    CASE WHEN coalesce(email, '') = '' THEN 'missing_email' WHEN NOT accepted THEN 'invalid_email' END AS rejection
FROM ${valued_customers} AS c
