WITH products AS (
    SELECT
        category,
        sum(total_amount) FILTER (year(order_date) = 2023) AS old_revenue,
        sum(total_amount) FILTER (year(order_date) = 2024) AS new_revenue,
        sum(quantity) FILTER (year(order_date) = 2023) AS old_units,
        sum(quantity) FILTER (year(order_date) = 2024) AS new_units
    FROM ${silver_orders}
    WHERE year(order_date) IN (2023, 2024) AND quantity > 0 AND total_amount IS NOT NULL
    GROUP BY category, product_id
)
SELECT
    category,
    coalesce(sum(old_revenue), 0) AS revenue_before,
    coalesce(sum((new_units - old_units) * old_revenue / old_units), 0) AS volume_effect,
    coalesce(sum(new_units * (new_revenue / new_units - old_revenue / old_units)), 0) AS price_effect,
    coalesce(sum(new_revenue) FILTER (old_units IS NULL), 0) AS new_products,
    coalesce(-sum(old_revenue) FILTER (new_units IS NULL), 0) AS dropped_products,
    coalesce(sum(new_revenue), 0) AS revenue_after
FROM products
GROUP BY category
