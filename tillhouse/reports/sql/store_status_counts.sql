SELECT
    nullif(upper(trim(store_location, ' ')), '') AS store,
    nullif(upper(trim(order_status, ' ')), '') AS status,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY store) AS share_of_store,
    sum(total_amount) AS revenue
FROM ${silver_orders}
GROUP BY store, status
