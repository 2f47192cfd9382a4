WITH aged AS (
    SELECT
        o.*, gender, loyalty_points,
        year(order_date) - year(date_of_birth)
            - (strftime(order_date, '%m%d') < strftime(date_of_birth, '%m%d'))::INTEGER AS years_old
    FROM ${silver_orders} AS o
    LEFT JOIN ${silver_customers} AS c ON o.customer_id = c.customer_id
)
SELECT
    if(years_old BETWEEN 0 AND 119, years_old // 10 * 10, NULL)::INTEGER AS age_band,
    gender,
    category,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customers,
    sum(total_amount) AS revenue,
    avg(loyalty_points) AS avg_loyalty_points
FROM aged
GROUP BY ALL
