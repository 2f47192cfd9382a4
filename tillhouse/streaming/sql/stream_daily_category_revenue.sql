SELECT
    order_date, category, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    round(coalesce(sum(total_amount), 0), 4) AS revenue
FROM ${stream_silver_orders}
GROUP BY ALL
