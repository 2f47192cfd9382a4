WITH
    counts AS (
        SELECT column_name, upper(trim(cell, ' ')) AS tidied, sum(in_feed) AS feed, sum(1 - in_feed) AS history
        FROM (SELECT *, 0 AS in_feed FROM landed_orders UNION ALL SELECT *, 1 FROM order_feed)
        UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (category, discount, payment_method, store_location, order_status)
        )
        GROUP BY ALL
    ),
    shares AS (
        SELECT
            *,
            (feed + 1) / sum(feed + 1) OVER (PARTITION BY column_name) AS feed_share,
            (history + 1) / sum(history + 1) OVER (PARTITION BY column_name) AS history_share
        FROM counts
    )
SELECT
    column_name,
    count(feed) AS value_count,
    count(*) FILTER (history = 0) AS new_values,
    count(*) FILTER (feed = 0) AS vanished_values,
    coalesce(sum((feed_share - history_share) * ln(feed_share / history_share)), 0) AS drift
FROM (SELECT unnest(['category', 'discount', 'payment_method', 'store_location', 'order_status']) AS column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
