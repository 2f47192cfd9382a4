-- The silver rows for bronze_orders.
SELECT
    order_id, clean_date AS order_date, customer_id, product_id, product_name, clean_category AS category,
    clean_quantity AS quantity, clean_price AS unit_price, clean_discount AS discount, clean_total AS total_amount,
    payment_method, store_location, order_status, ingest_timestamp
FROM ${valued_orders}
WHERE version_place = 1 AND accepted
