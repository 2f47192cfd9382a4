-- The silver rows for one load of the order files, without its time.
WITH bronze_orders AS (SELECT * EXCLUDE file_id, 0 AS ingest_timestamp FROM ${order_file_rows})
SELECT * EXCLUDE ingest_timestamp
FROM ${cleaned_orders}
