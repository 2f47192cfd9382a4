WITH bronze_orders AS (FROM landed_orders)
SELECT
    discount AS raw_discount,
    count(*) AS order_count,
    clean_discount AS current_discount,
    proposed_discount,
    sum(clean_total) AS current_revenue,
    sum(clean_quantity::DOUBLE * clean_price * (1 - proposed_discount)) AS proposed_revenue
FROM (
    SELECT
        *,
        coalesce(
            try_cast(regexp_extract(replace(discount, ' ', ''), '^(\d+(\.\d+)?)%$', 1) AS DOUBLE) / 100, clean_discount
        ) AS proposed_discount
    FROM ${valued_orders}
    WHERE version_place = 1 AND accepted
)
GROUP BY ALL
