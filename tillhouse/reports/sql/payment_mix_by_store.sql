SELECT
    nullif(upper(trim(store_location, ' ')), '') AS store,
    date_trunc('month', order_date)::DATE AS order_month,
    coalesce(sum(total_amount) FILTER (paid_by = 'CARD'), 0) AS card,
    coalesce(sum(total_amount) FILTER (paid_by = 'CASH'), 0) AS cash,
    coalesce(sum(total_amount) FILTER (paid_by = 'WALLET'), 0) AS wallet,
    coalesce(sum(total_amount) FILTER (paid_by = 'BANK TRANSFER'), 0) AS bank_transfer,
    coalesce(sum(total_amount) FILTER (paid_by = 'GIFT CARD'), 0) AS gift_card,
    coalesce(sum(total_amount) FILTER (paid_by NOT IN ('CARD', 'CASH', 'WALLET', 'BANK TRANSFER', 'GIFT CARD')), 0)
        AS other
FROM (SELECT *, coalesce(upper(trim(payment_method, ' ')), '') AS paid_by FROM ${silver_orders})
GROUP BY ALL
