-- The rows of the order files, fields taken by position.
WITH file_lines AS (FROM order_file_lines)
SELECT
    file_id,
    fields[1] AS order_id,
    fields[2] AS order_date,
    fields[3] AS customer_id,
    fields[4] AS product_id,
    fields[5] AS product_name,
    fields[6] AS category,
    fields[7] AS quantity,
    fields[8] AS unit_price,
    fields[9] AS discount,
    fields[10] AS total_amount,
    fields[11] AS payment_method,
    fields[12] AS store_location,
    fields[13] AS order_status
FROM ${data_lines}
