SELECT
    "Year", "Month", count(*) AS row_count, count(product_name) AS named_rows,
    coalesce(sum(length(product_name)), 0)::BIGINT AS name_length, sum("Total_orders")::BIGINT AS order_count,
    coalesce(sum("Total_revenue"), 0) AS revenue
FROM ${gold_fact_sales}
GROUP BY ALL
