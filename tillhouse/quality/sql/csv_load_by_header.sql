WITH file_lines AS (FROM order_file_lines)
SELECT * EXCLUDE fits_header
FROM ${placed_orders}
