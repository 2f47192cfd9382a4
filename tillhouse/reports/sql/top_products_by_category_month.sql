SELECT
    order_month,
    category,
    row_number() OVER (PARTITION BY order_month, category ORDER BY round(revenue, 4) DESC, product_id)::INTEGER
        AS place,
    product_id,
    revenue,
    units
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month, category, product_id, sum(total_amount) AS revenue,
        sum(quantity)::BIGINT AS units
    FROM ${silver_orders}
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
