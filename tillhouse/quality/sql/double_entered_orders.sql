SELECT order_id, min(order_id) OVER twins AS first_order_id, count(*) OVER twins AS set_size, total_amount
FROM ${silver_orders}
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    AND unit_price IS NOT NULL
WINDOW twins AS (PARTITION BY customer_id, product_id, order_date, quantity, unit_price, discount, store_location)
QUALIFY order_id != first_order_id
