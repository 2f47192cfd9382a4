WITH
    bronze_orders AS (FROM landed_orders),
    totals AS (
        SELECT
            order_id,
            try_cast(
                regexp_extract(total_amount, '^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$', 1)
                AS DOUBLE
            ) AS stated_total,
            clean_total AS computed_total
        FROM ${valued_orders}
        WHERE version_place = 1 AND accepted
    )
SELECT
    order_id,
    CASE
        WHEN computed_total IS NULL THEN 'no_computed_total'
        WHEN stated_total IS NULL THEN 'no_stated_total'
        WHEN round(abs(stated_total - computed_total), 4) > 0.01 THEN 'differs'
    END AS problem,
    stated_total,
    computed_total,
    stated_total - computed_total AS difference
FROM totals
WHERE problem IS NOT NULL
