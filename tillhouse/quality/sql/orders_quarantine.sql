WITH bronze_orders AS (FROM landed_orders)
SELECT
    order_id, order_date, customer_id, product_id, product_name, category, quantity, unit_price, discount,
    total_amount, payment_method, store_location, order_status, ingest_timestamp,
    CASE
        WHEN version_place > 1 THEN 'duplicate'
        WHEN quantity IS NULL THEN 'missing_quantity'
        WHEN clean_quantity < 0 THEN 'negative_quantity'
        ELSE 'unreadable_quantity'
    END AS reason
FROM ${valued_orders}
WHERE version_place > 1 OR NOT accepted
