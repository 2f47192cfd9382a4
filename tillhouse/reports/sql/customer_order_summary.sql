WITH o AS (
    SELECT
        *,
        nullif(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), 0) AS gap,
        count(category) OVER (PARTITION BY customer_id, category) AS category_orders
    FROM ${silver_orders}
)
SELECT
    c.customer_id,
    status,
    loyalty_points,
    count(o.customer_id) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    max(gap)::INTEGER AS longest_gap_days,
    first(category ORDER BY category_orders DESC, category) AS favourite_category
FROM ${silver_customers} AS c
LEFT JOIN o ON o.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY ALL
