WITH RECURSIVE
    sold AS (
        SELECT product_id, date_diff('month', order_date, DATE '2024-12-01') AS to_go, sum(quantity)::DOUBLE AS units
        FROM ${silver_orders}
        WHERE product_id IS NOT NULL AND order_date < DATE '2025-01-01'
        GROUP BY ALL
    ),
    smoothed (product_id, to_go, months, level, trend) AS (
        SELECT product_id, max(to_go), 1, arg_max(units, to_go), 0::DOUBLE FROM sold GROUP BY product_id
        UNION ALL
        SELECT
            old.product_id,
            old.to_go - 1,
            old.months + 1,
            0.5 * coalesce(units, 0) + 0.5 * (old.level + old.trend) AS new_level,
            0.2 * (new_level - old.level) + 0.8 * old.trend
        FROM smoothed AS old
        LEFT JOIN sold ON sold.product_id = old.product_id AND sold.to_go = old.to_go - 1
        WHERE old.to_go > 0
    )
SELECT
    product_id,
    months,
    if(abs(level) < 1e-9, 0, level) AS "level",
    if(abs(trend) < 1e-9, 0, trend) AS trend,
    if(level + trend < 1e-9, 0, level + trend) AS next_month_units
FROM smoothed
WHERE to_go = 0
