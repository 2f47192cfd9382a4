WITH
    bronze_orders AS (FROM landed_orders),
    bronze_customers AS (FROM landed_customers),
    o AS (
        SELECT *, discount IN ('none', 'five', 'Ten', '0%', '5%', '15%', '20%', '25%', '30%') AS has_new_discount
        FROM ${valued_orders}
        WHERE version_place = 1 AND accepted
    ),
    c AS (FROM ${valued_customers} WHERE version_place = 1 AND accepted),
    dates (column_name, written) AS (
        SELECT 'order_date', order_date FROM o
        UNION ALL SELECT 'date_of_birth', date_of_birth FROM c
        UNION ALL SELECT 'registration_date', registration_date FROM c
    ),
    effects (column_name, is_changed, was_lost) AS (
        SELECT
            column_name,
            regexp_full_match(written, '\d\d\.\d\d\.\d{4}|\d{8}')
                AND year(try_strptime(written, ['%d.%m.%Y', '%Y%m%d'])) > 0,
            true
        FROM dates
        UNION ALL SELECT 'category', clean_category IN ('CLOTHS', 'ELECTORNICS', 'HOME&LIVING'), false FROM o
        UNION ALL SELECT 'quantity', false, false FROM o
        UNION ALL SELECT 'unit_price', false, false FROM o
        UNION ALL SELECT 'discount', has_new_discount, clean_discount IS NULL FROM o
        UNION ALL
        SELECT
            'total_amount',
            has_new_discount AND clean_price IS NOT NULL AND clean_total IS DISTINCT FROM 0,
            clean_total IS NULL
        FROM o
        UNION ALL SELECT 'gender', upper(gender) IN ('M', 'F'), true FROM c
        UNION ALL SELECT 'loyalty_points', false, false FROM c
        UNION ALL SELECT 'status', false, false FROM c
    )
SELECT
    column_name,
    count(was_lost) AS silver_rows,
    count(*) FILTER (is_changed) AS changed_rows,
    count(*) FILTER (is_changed AND was_lost) AS recovered_rows
FROM unnest([
    'order_date', 'category', 'quantity', 'unit_price', 'discount', 'total_amount',
    'gender', 'date_of_birth', 'registration_date', 'loyalty_points', 'status'
]) AS converted (column_name)
LEFT JOIN effects USING (column_name)
GROUP BY column_name
