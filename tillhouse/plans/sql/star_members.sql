-- The star schema's order fact without its generated keys.
SELECT
    order_id, coalesce(strftime(order_date, '%Y%m%d')::INTEGER, -1) AS date_key, c.customer_id, product_id,
    nullif(upper(trim(store_location, ' ')), '') AS store, quantity, total_amount
FROM ${silver_orders} AS o
LEFT JOIN ${silver_customers} AS c ON o.customer_id = c.customer_id
