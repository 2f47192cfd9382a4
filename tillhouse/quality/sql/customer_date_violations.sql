WITH
    c AS (FROM ${silver_customers} WHERE customer_id IS NOT NULL),
    gaps (customer_id, rule, days_off) AS (
        SELECT customer_id, 'born_after_registration', date_of_birth - registration_date FROM c
        UNION ALL
        SELECT
            customer_id, 'registered_after_load', registration_date - make_timestamp(epoch_us(ingest_timestamp))::DATE
        FROM c
        UNION ALL
        SELECT customer_id, 'ordered_before_registration', max(registration_date - order_date)
        FROM c
        JOIN ${silver_orders} USING (customer_id)
        GROUP BY customer_id
    )
SELECT customer_id, rule, days_off::INTEGER AS days_off
FROM gaps
WHERE days_off > 0
