-- Every row of bronze_orders with its place among the versions of its order; 1 is the chosen one.
SELECT
    *,
    row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingest_timestamp DESC, order_date, customer_id, product_id, product_name, category, quantity,
            unit_price, discount, total_amount, payment_method, store_location, order_status
    ) AS version_place
FROM bronze_orders
