WITH bronze_orders AS (FROM order_feed)
SELECT
    order_id,
    clean_date AS order_date,
    ingest_timestamp,
    (make_timestamp(epoch_us(ingest_timestamp))::DATE - clean_date)::INTEGER AS days_late,
    CASE WHEN days_late BETWEEN 0 AND 3 THEN 'on_time' WHEN days_late > 3 THEN 'late' ELSE 'suspect' END AS route
FROM ${valued_orders}
