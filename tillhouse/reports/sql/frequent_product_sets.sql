WITH RECURSIVE
    contents AS ${basket_contents},
    limits AS (SELECT max(basket) AS all_baskets, greatest(3, max(basket) / 1000) AS needed FROM contents),
    occurrences AS (
        SELECT basket, [product_id] AS products FROM contents
        UNION ALL
        SELECT o.basket, list_append(products, product_id)
        FROM occurrences AS o
        JOIN contents AS c ON c.basket = o.basket AND c.product_id > o.products[-1]
        WHERE len(products) < 4
        QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT needed FROM limits)
    )
SELECT
    products, len(products)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT all_baskets FROM limits) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
