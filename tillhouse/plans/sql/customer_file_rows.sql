-- The rows of the customer files, fields taken by position.
WITH file_lines AS (FROM ${customer_csv_lines})
SELECT
    file_id,
    fields[1] AS customer_id,
    fields[2] AS customer_name,
    fields[3] AS email,
    fields[4] AS phone,
    fields[5] AS gender,
    fields[6] AS date_of_birth,
    fields[7] AS city,
    fields[8] AS state,
    fields[9] AS registration_date,
    fields[10] AS loyalty_points,
    fields[11] AS status
FROM ${data_lines}
