SELECT
    customer_id, email, loyalty_points, max(order_date) AS last_order_date,
    (DATE '2025-01-01' - max(order_date))::INTEGER AS days_idle
FROM ${silver_customers}
LEFT JOIN (FROM ${silver_orders} WHERE order_date < DATE '2025-01-01') USING (customer_id)
WHERE customer_id IS NOT NULL AND status = 'ACTIVE'
GROUP BY ALL
HAVING count(*) FILTER (order_date >= DATE '2024-07-05') = 0
