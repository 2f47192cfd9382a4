WITH
    bronze_orders AS (SELECT * EXCLUDE file_id, 0 AS ingest_timestamp FROM ${order_file_rows}),
    bronze_customers AS (SELECT * EXCLUDE file_id, 0 AS ingest_timestamp FROM ${customer_file_rows}),
    clean_orders AS ${cleaned_orders},
    clean_customers AS ${cleaned_customers}
FROM ${summed_sales}
