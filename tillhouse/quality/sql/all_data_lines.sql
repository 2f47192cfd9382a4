-- The data lines of both sources.
(WITH file_lines AS (FROM order_file_lines) SELECT 'orders' AS source, * FROM ${data_lines})
UNION ALL
(WITH file_lines AS (FROM customer_file_lines) SELECT 'customers' AS source, * FROM ${data_lines})
