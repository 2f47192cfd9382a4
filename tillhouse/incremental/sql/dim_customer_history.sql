WITH
    bronze_customers AS (FROM landed_customers UNION ALL FROM customer_feed),
    timeline AS (
        SELECT customer_id, ingest_timestamp, [upper(city), upper(state), clean_status] AS tracked
        FROM ${valued_customers}
        WHERE customer_id != ''
        QUALIFY row_number() OVER (PARTITION BY customer_id, ingest_timestamp ORDER BY version_place) = 1
    ),
    starts AS (
        FROM timeline
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY ingest_timestamp)
    )
SELECT
    customer_id,
    row_number() OVER life::INTEGER AS version_no,
    tracked[1] AS city,
    tracked[2] AS state,
    tracked[3] AS status,
    ingest_timestamp AS valid_from,
    lead(ingest_timestamp) OVER life AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY customer_id ORDER BY ingest_timestamp)
