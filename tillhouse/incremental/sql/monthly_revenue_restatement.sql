WITH
    earlier AS (
        SELECT * EXCLUDE ingest_timestamp, date_trunc('month', order_date)::DATE AS order_month
        FROM ${silver_orders}
    ),
    later AS (
        SELECT * EXCLUDE ingest_timestamp, date_trunc('month', order_date)::DATE AS order_month
        FROM ${silver_orders_upsert}
    ),
    differences AS ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
SELECT
    order_month,
    count(*) FILTER (is_earlier) AS orders_before,
    count(*) FILTER (NOT is_earlier) AS orders_after,
    coalesce(sum(total_amount) FILTER (is_earlier), 0) AS revenue_before,
    coalesce(sum(total_amount) FILTER (NOT is_earlier), 0) AS revenue_after
FROM (SELECT *, true AS is_earlier FROM earlier UNION ALL SELECT *, false FROM later) AS sides
SEMI JOIN differences ON differences.order_month IS NOT DISTINCT FROM sides.order_month
GROUP BY order_month
