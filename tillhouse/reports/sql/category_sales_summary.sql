SELECT
    category,
    count(*) AS order_count,
    avg(quantity) AS avg_quantity,
    min(unit_price) AS min_price,
    max(unit_price) AS max_price,
    sum(total_amount) AS revenue,
    avg(total_amount) AS avg_order_value,
    quantile_cont(total_amount, 0.5) AS median_order_value,
    quantile_cont(total_amount, 0.9) AS p90_order_value
FROM ${silver_orders}
GROUP BY category
