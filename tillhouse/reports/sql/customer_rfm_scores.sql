WITH buyers AS (
    SELECT
        customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days, count(*) AS frequency,
        round(coalesce(sum(total_amount), 0), 4) AS monetary
    FROM ${silver_orders}
    WHERE customer_id IS NOT NULL AND order_date < DATE '2025-01-01'
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
