-- Every row of bronze_customers, trimmed, with its version place and its cleaned values.
SELECT
    *,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY ingest_timestamp DESC, customer_name, email, phone, gender, date_of_birth, city, state,
            registration_date, loyalty_points, status
    ) AS version_place,
    CASE upper(gender) WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE 'U' END AS clean_gender,
    CASE
        WHEN date_of_birth LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
            THEN try_strptime(replace(date_of_birth, '/', '-'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(date_of_birth, '\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}')
            THEN try_strptime(replace(date_of_birth, '/', '-'), '%d-%m-%Y')::DATE
    END AS clean_birth,
    CASE
        WHEN registration_date LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
            THEN try_strptime(replace(registration_date, '/', '-'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(registration_date, '\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}')
            THEN try_strptime(replace(registration_date, '/', '-'), '%d-%m-%Y')::DATE
    END AS clean_registration,
    try_cast(regexp_replace(loyalty_points, '[^0-9]', '', 'g') AS INTEGER) AS clean_points,
    CASE WHEN upper(status) IN ('ACTIVE', 'INACTIVE') THEN upper(status) ELSE 'UNKNOWN' END AS clean_status,
    coalesce(regexp_full_match(email, '[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\r?\n?'), false) AS accepted
FROM (SELECT trim(COLUMNS(* EXCLUDE ingest_timestamp), ' '), ingest_timestamp, raw FROM bronze_customers AS raw)
