WITH
    bronze_orders AS (FROM landed_orders UNION ALL FROM order_feed),
    timeline AS (
        SELECT order_id, epoch_us(ingest_timestamp) AS loaded, upper(trim(order_status, ' ')) AS status
        FROM ${ranked_orders}
        WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id, ingest_timestamp ORDER BY version_place) = 1
    ),
    starts AS (
        FROM timeline
        WHERE status != ''
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY loaded)
    ),
    moves AS (
        SELECT
            order_id, lag(status) OVER life AS from_status, status AS to_status,
            (loaded - lag(loaded) OVER life) / 3.6e9 AS waited
        FROM starts
        WINDOW life AS (PARTITION BY order_id ORDER BY loaded)
    )
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(waited) AS avg_hours, max(waited) AS max_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
