WITH
    bronze_orders AS (FROM landed_orders),
    judged AS (SELECT *, version_place = 1 AND accepted AS kept FROM ${valued_orders})
SELECT
    date_trunc('month', clean_date)::DATE AS order_month,
    count(*) AS bronze_rows,
    count(*) FILTER (version_place > 1) AS duplicate_rows,
    count(*) FILTER (version_place = 1 AND NOT accepted) AS bad_quantity_rows,
    count(*) FILTER (kept) AS silver_rows,
    count(order_id) FILTER (kept) AS gold_orders,
    coalesce(sum(clean_total) FILTER (kept), 0) AS silver_revenue,
    silver_revenue AS gold_revenue
FROM judged
GROUP BY order_month
