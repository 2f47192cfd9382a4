WITH daily AS (
    SELECT
        nullif(upper(trim(store_location, ' ')), '') AS store, order_date, count(*) AS order_count,
        coalesce(sum(total_amount), 0) AS revenue
    FROM ${silver_orders}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    sum(past.revenue) FILTER (d.order_date - past.order_date < 7) / 7 AS avg_7_days,
    sum(past.revenue) / 28 AS avg_28_days
FROM daily AS d
JOIN daily AS past ON past.store IS NOT DISTINCT FROM d.store AND d.order_date - past.order_date BETWEEN 0 AND 27
GROUP BY ALL
