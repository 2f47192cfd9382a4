-- Every non-null raw value whose rule can fail, and whether it does.
WITH
    bronze_orders AS (FROM landed_orders),
    bronze_customers AS (FROM landed_customers),
    o AS ${valued_orders},
    c AS ${valued_customers}
FROM (
    SELECT 'order_date' AS column_name, order_date AS raw_value, clean_date IS NULL AS is_lost FROM o
    UNION ALL SELECT 'unit_price', unit_price, clean_price IS NULL FROM o
    UNION ALL SELECT 'discount', discount, clean_discount IS NULL FROM o
    UNION ALL SELECT 'quantity', quantity, NOT accepted FROM o
    UNION ALL SELECT 'date_of_birth', raw.date_of_birth, clean_birth IS NULL FROM c
    UNION ALL SELECT 'registration_date', raw.registration_date, clean_registration IS NULL FROM c
    UNION ALL SELECT 'loyalty_points', raw.loyalty_points, clean_points IS NULL FROM c
    UNION ALL SELECT 'gender', raw.gender, clean_gender = 'U' FROM c
    UNION ALL SELECT 'status', raw.status, clean_status = 'UNKNOWN' FROM c
    UNION ALL SELECT 'email', raw.email, NOT accepted FROM c
)
WHERE raw_value IS NOT NULL
