-- The data lines of file_lines as orders, each field under the name that its file's header gives it.
WITH headed AS (
    SELECT *, [lower(trim(piece, ' ')) FOR piece IN string_split(replace(header, '"', ''), ',')] AS heads
    FROM ${data_lines}
)
SELECT
    file_id,
    line_no,
    fields[list_position(heads, 'order_id')] AS order_id,
    fields[list_position(heads, 'order_date')] AS order_date,
    fields[list_position(heads, 'customer_id')] AS customer_id,
    fields[list_position(heads, 'product_id')] AS product_id,
    fields[list_position(heads, 'product_name')] AS product_name,
    fields[list_position(heads, 'category')] AS category,
    fields[list_position(heads, 'quantity')] AS quantity,
    fields[list_position(heads, 'unit_price')] AS unit_price,
    fields[list_position(heads, 'discount')] AS discount,
    fields[list_position(heads, 'total_amount')] AS total_amount,
    fields[list_position(heads, 'payment_method')] AS payment_method,
    fields[list_position(heads, 'store_location')] AS store_location,
    fields[list_position(heads, 'order_status')] AS order_status,
    len(fields) = len(heads) AS fits_header
FROM headed
