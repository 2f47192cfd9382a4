WITH
    bronze_orders AS (FROM landed_orders),
    first_loads AS (
        SELECT make_timestamp(epoch_us(ingest_timestamp))::DATE - clean_date AS days_late
        FROM ${valued_orders}
        WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_timestamp, clean_date) = 1
    )
SELECT
    days_late::INTEGER AS days_late,
    count(*) AS order_count,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_arrived
FROM first_loads
WHERE days_late >= 0
GROUP BY first_loads.days_late
