SELECT
    order_id, order_date, o.customer_id, customer_name, product_id, product_name, category, quantity, unit_price,
    discount, total_amount, city, state, gender, loyalty_points, year(order_date)::INTEGER AS "Year",
    month(order_date)::INTEGER AS "Month", day(order_date)::INTEGER AS "Day"
FROM ${silver_orders} AS o
LEFT JOIN ${silver_customers} AS c ON o.customer_id = c.customer_id
