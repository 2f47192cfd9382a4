WITH visits AS (
    SELECT DISTINCT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM ${silver_orders}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    d.order_date,
    count(DISTINCT customer_id) FILTER (first_date = d.order_date) AS new_buyers,
    count(DISTINCT customer_id) FILTER (v.order_date = d.order_date) AS buyers_1_day,
    count(DISTINCT customer_id) FILTER (v.order_date > d.order_date - 7) AS buyers_7_days,
    count(DISTINCT customer_id) AS buyers_30_days
FROM (SELECT DISTINCT order_date FROM visits) AS d
JOIN visits AS v ON v.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY d.order_date
