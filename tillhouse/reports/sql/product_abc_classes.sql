WITH
    products AS (
        SELECT
            product_id, count(*) AS order_count, sum(quantity)::BIGINT AS units,
            round(coalesce(sum(total_amount), 0), 4)::DECIMAL(34, 4) AS earned
        FROM ${silver_orders}
        WHERE product_id IS NOT NULL
        GROUP BY product_id
        HAVING earned > 0
    ),
    ranked AS (
        SELECT *, row_number() OVER best AS place, sum(earned) OVER best AS so_far, sum(earned) OVER () AS total
        FROM products
        WINDOW best AS (ORDER BY earned DESC, product_id)
    )
SELECT
    product_id, place, order_count, units, earned::DOUBLE AS revenue, so_far::DOUBLE / total AS cumulative_share,
    CASE
        WHEN (so_far - earned) * 100 < total * 80 THEN 'A'
        WHEN (so_far - earned) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
