WITH
    bronze_orders AS (FROM landed_orders),
    readings AS (
        SELECT
            *,
            make_timestamp(epoch_us(ingest_timestamp))::DATE AS load_date,
            try_strptime(replace(order_date, '/', '-'), '%m-%d-%Y')::DATE AS likely_date
        FROM ${valued_orders}
        WHERE version_place = 1 AND accepted AND regexp_full_match(order_date, '\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}')
    )
SELECT
    order_id, r.order_date AS raw_order_date, clean_date AS order_date, likely_date, ingest_timestamp,
    clean_total AS total_amount
FROM readings AS r
WHERE load_date - likely_date BETWEEN 0 AND 3 AND (load_date - clean_date BETWEEN 0 AND 3) IS NOT TRUE
