WITH judged AS (
    SELECT *, median(unit_price::DECIMAL(18, 3)) OVER product AS middle, count(*) OVER product AS priced_orders
    FROM ${silver_orders}
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT
    order_id, product_id, unit_price, middle::DOUBLE AS median_price, priced_orders,
    CASE WHEN unit_price > 3 * middle THEN 'high' WHEN 3 * unit_price < middle THEN 'low' END AS direction
FROM judged
WHERE priced_orders >= 5 AND middle > 0 AND direction IS NOT NULL
