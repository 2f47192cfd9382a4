WITH members AS (
    SELECT
        customer_id, date_trunc('month', registration_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM ${silver_customers}
    WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS buyers,
    buyers / cohort_size AS retention,
    coalesce(sum(total_amount), 0) AS revenue
FROM members
JOIN ${silver_orders} USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
