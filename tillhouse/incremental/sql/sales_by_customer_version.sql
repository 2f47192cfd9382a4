SELECT
    order_id, order_date, o.customer_id, total_amount, version_no, city, state, status,
    make_timestamp(epoch_us(valid_from))::DATE > order_date AS backdated
FROM ${silver_orders} AS o
LEFT JOIN ${dim_customer_history} AS h ON h.customer_id = if(order_date IS NULL, NULL, o.customer_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY if(backdated, version_no, -version_no)) = 1
