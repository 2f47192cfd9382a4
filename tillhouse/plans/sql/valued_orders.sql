-- Every row of bronze_orders with its version place and, beside the raw text, its cleaned values.
SELECT
    *,
    CASE
        WHEN order_date LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
            THEN try_strptime(replace(order_date, '/', '-'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(order_date, '\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}')
            THEN try_strptime(replace(order_date, '/', '-'), '%d-%m-%Y')::DATE
    END AS clean_date,
    CASE upper(trim(category, ' '))
        WHEN 'ELECTRONIC' THEN 'ELECTRONICS'
        WHEN 'HOME AND LIVING' THEN 'HOME & LIVING'
        WHEN 'FASHION' THEN 'CLOTHING'
        ELSE upper(trim(category, ' '))
    END AS clean_category,
    try_cast(regexp_extract(quantity, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) AS clean_quantity,
    try_cast(
        regexp_extract(unit_price, '^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$', 1)
        AS DECIMAL(10, 2)
    ) AS clean_price,
    CASE
        WHEN discount IS NULL OR discount = '5%' THEN 0
        WHEN discount IN ('ten', '10%') THEN 0.1
        ELSE try_cast(
            regexp_extract(discount, '^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$', 1)
            AS DOUBLE
        )
    END AS clean_discount,
    (clean_quantity::DECIMAL(20, 0) * clean_price)::DOUBLE * (1 - clean_discount) AS clean_total,
    coalesce(clean_quantity >= 0, false) AS accepted
FROM ${ranked_orders}
