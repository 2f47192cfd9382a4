SELECT
    order_id, o.customer_id, o.ingest_timestamp AS order_loaded_at, c.ingest_timestamp AS customer_loaded_at,
    trim(c.customer_name, ' ') AS customer_name, trim(c.city, ' ') AS city
FROM order_feed AS o
ANTI JOIN landed_customers AS known ON trim(known.customer_id, ' ') = o.customer_id
LEFT JOIN customer_feed AS c
    ON trim(c.customer_id, ' ') = o.customer_id
    AND abs(epoch_us(c.ingest_timestamp) - epoch_us(o.ingest_timestamp)) <= 86400000000
WHERE o.customer_id IS NOT NULL
