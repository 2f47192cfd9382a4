WITH bronze_orders AS (FROM order_feed)
SELECT
    order_id, clean_date AS order_date, o.customer_id, product_id, clean_category AS category,
    clean_quantity AS quantity, clean_total AS total_amount, customer_name, city, state, gender, o.ingest_timestamp
FROM ${valued_orders} AS o
LEFT JOIN ${silver_customers} AS c ON o.customer_id = c.customer_id
WHERE accepted
