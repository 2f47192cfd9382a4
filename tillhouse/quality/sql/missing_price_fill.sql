WITH clean AS ${silver_orders}
SELECT
    o.order_id,
    o.product_id,
    o.order_date,
    max(donor.order_date) AS price_date,
    first(donor.unit_price ORDER BY donor.order_date DESC, donor.unit_price) AS filled_price,
    o.quantity::DOUBLE * filled_price * (1 - o.discount) AS filled_total
FROM (FROM clean WHERE unit_price IS NULL) AS o
LEFT JOIN (FROM clean WHERE unit_price > 0) AS donor
    ON donor.product_id = o.product_id AND donor.order_date <= o.order_date
GROUP BY o.order_id, o.product_id, o.order_date, o.quantity, o.discount
