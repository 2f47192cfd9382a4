-- The declared columns of both sources, in file order.
SELECT
    'orders' AS source,
    'landed_orders' AS table_name,
    [
        'order_id', 'order_date', 'customer_id', 'product_id', 'product_name', 'category', 'quantity', 'unit_price',
        'discount', 'total_amount', 'payment_method', 'store_location', 'order_status'
    ] AS declared
UNION ALL
SELECT
    'customers',
    'landed_customers',
    [
        'customer_id', 'customer_name', 'email', 'phone', 'gender', 'date_of_birth', 'city', 'state',
        'registration_date', 'loyalty_points', 'status'
    ]
