SELECT
    count(*) AS order_count,
    count(total_amount) AS valued_orders,
    count(DISTINCT customer_id) AS customers,
    sum(quantity)::BIGINT AS units,
    sum(quantity::DOUBLE * unit_price) FILTER (total_amount IS NOT NULL) AS gross_revenue,
    sum(total_amount) AS revenue,
    avg(total_amount) AS avg_order_value
FROM ${silver_orders}
