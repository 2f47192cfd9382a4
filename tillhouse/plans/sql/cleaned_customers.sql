-- The silver rows for bronze_customers.
SELECT
    customer_id, customer_name, email, phone, clean_gender AS gender, city, state, clean_points AS loyalty_points,
    clean_status AS status, ingest_timestamp, accepted AS email_valid, clean_birth AS date_of_birth,
    clean_registration AS registration_date
FROM ${valued_customers}
WHERE version_place = 1 AND accepted
