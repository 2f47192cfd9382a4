WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS popularity, max(basket) OVER () AS all_baskets
    FROM ${basket_contents}
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets,
    count(*) / a.popularity AS confidence_a_to_b,
    count(*) / b.popularity AS confidence_b_to_a,
    count(*) * a.all_baskets / (a.popularity * b.popularity) AS lift
FROM contents AS a
JOIN contents AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.popularity, b.popularity, a.all_baskets
HAVING count(*) >= 3
