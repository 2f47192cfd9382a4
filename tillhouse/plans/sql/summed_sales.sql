-- The sales fact for clean_orders and clean_customers.
SELECT
    product_id, product_name, o.customer_id, customer_name, category, year(order_date)::INTEGER AS "Year",
    month(order_date)::INTEGER AS "Month", order_date, gender, city, state, loyalty_points,
    sum(total_amount) AS "Total_revenue", sum(quantity)::DOUBLE AS "Total_quantity",
    count(DISTINCT order_id) AS "Total_orders", avg(total_amount) AS "Avg_revenue", avg(quantity) AS "Avg_quantity",
    avg(loyalty_points) AS "Avg_loyalty_points", min(unit_price) AS "Min_price", max(unit_price) AS "Max_price"
FROM clean_orders AS o
LEFT JOIN clean_customers AS c ON o.customer_id = c.customer_id
GROUP BY ALL
