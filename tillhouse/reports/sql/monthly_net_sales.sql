SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    sum(quantity * unit_price::DOUBLE) AS gross_revenue,
    sum(quantity * unit_price::DOUBLE * discount) AS discounts,
    sum(if(status = 'CANCELLED', total_amount, 0)) AS cancellations,
    sum(if(status = 'RETURNED', total_amount, 0)) AS "returns",
    sum(if(status IN ('CANCELLED', 'RETURNED'), 0, total_amount)) AS net_revenue
FROM (SELECT *, upper(trim(order_status, ' ')) AS status FROM ${silver_orders})
WHERE total_amount IS NOT NULL
GROUP BY ALL
