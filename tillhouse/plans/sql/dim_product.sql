WITH counted AS (
    SELECT
        *,
        count(product_name) OVER (PARTITION BY product_id, product_name) AS name_orders,
        count(category) OVER (PARTITION BY product_id, category) AS category_orders
    FROM ${silver_orders}
    WHERE product_id IS NOT NULL
)
SELECT
    product_id,
    first(product_name ORDER BY name_orders DESC, product_name) AS product_name,
    first(category ORDER BY category_orders DESC, category) AS category,
    count(DISTINCT product_name) AS name_variants,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    min(unit_price) AS min_price,
    max(unit_price) AS max_price
FROM counted
GROUP BY product_id
