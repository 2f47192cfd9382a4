WITH
    bronze_orders AS (FROM order_feed),
    windowed AS (
        SELECT
            *,
            time_bucket(INTERVAL 15 MINUTE, ingest_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM ${valued_orders}
    )
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS row_count,
    count(*) FILTER (clean_date IS NULL) AS bad_dates,
    count(*) FILTER (NOT accepted) AS bad_quantities,
    count(*) FILTER (clean_price IS NULL) AS bad_prices,
    count(*) FILTER (clean_discount IS NULL) AS bad_discounts
FROM windowed
GROUP BY window_start
