-- The distinct products of each customer on each day.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
FROM ${silver_orders}
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
