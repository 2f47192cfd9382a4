WITH
    bronze_customers AS (FROM landed_customers UNION ALL FROM customer_feed),
    usable AS (
        SELECT
            customer_id, ingest_timestamp, nullif(customer_name, '') AS customer_name,
            if(accepted, email, NULL) AS email, nullif(phone, '') AS phone, nullif(clean_gender, 'U') AS gender,
            clean_birth AS date_of_birth, nullif(city, '') AS city, nullif(state, '') AS state,
            clean_registration AS registration_date, clean_points AS loyalty_points,
            nullif(clean_status, 'UNKNOWN') AS status
        FROM ${valued_customers}
        WHERE customer_id != ''
    )
SELECT
    customer_id,
    any_value(
        COLUMNS(* EXCLUDE (customer_id, ingest_timestamp))
        ORDER BY ingest_timestamp DESC, COLUMNS(* EXCLUDE (customer_id, ingest_timestamp)) DESC
    ),
    count(*) AS records
FROM usable
GROUP BY customer_id
