WITH bronze_orders AS (FROM landed_orders)
SELECT
    order_id, ingest_timestamp,
    o.order_date AS raw_order_date, clean_date AS order_date,
    o.category AS raw_category, clean_category AS category,
    o.quantity AS raw_quantity, clean_quantity AS quantity,
    o.unit_price AS raw_unit_price, clean_price AS unit_price,
    o.discount AS raw_discount, clean_discount AS discount,
    o.total_amount AS raw_total_amount, clean_total AS total_amount,
    CASE
        WHEN o.quantity IS NULL THEN 'missing_quantity'
        WHEN clean_quantity IS NULL THEN 'unreadable_quantity'
        WHEN clean_quantity < 0 THEN 'negative_quantity'
    END AS rejection
FROM ${valued_orders} AS o
