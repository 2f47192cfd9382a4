WITH months AS (
    SELECT
        date_trunc('month', order_date) AS start, count(*) AS order_count, sum(quantity)::BIGINT AS units,
        coalesce(sum(total_amount), 0) AS revenue
    FROM ${silver_orders}
    GROUP BY start
)
SELECT
    year(m.start)::INTEGER AS "year",
    month(m.start)::INTEGER AS "month",
    m.order_count,
    m.units,
    m.revenue,
    if(round(last_month.revenue, 4) != 0, m.revenue / last_month.revenue, NULL) AS ratio_to_prior_month,
    if(round(last_year.revenue, 4) != 0, m.revenue / last_year.revenue, NULL) AS ratio_to_prior_year,
    (SELECT sum(revenue) FROM months WHERE start BETWEEN date_trunc('year', m.start) AND m.start)
        AS revenue_year_to_date
FROM months AS m
LEFT JOIN months AS last_month ON last_month.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.start = m.start - INTERVAL 1 YEAR
