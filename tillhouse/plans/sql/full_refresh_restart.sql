WITH
    bronze_orders AS (SELECT * EXCLUDE file_id, 0 AS ingest_timestamp FROM ${order_file_rows}),
    bronze_customers AS (SELECT * EXCLUDE file_id, 0 AS ingest_timestamp FROM ${customer_file_rows}),
    clean_orders AS ${cleaned_orders},
    clean_customers AS ${cleaned_customers}
SELECT 'bronze_orders' AS table_name, count(*) AS row_count, 1 AS written_in_run FROM bronze_orders
UNION ALL SELECT 'bronze_customers', count(*), 1 FROM bronze_customers
UNION ALL SELECT 'silver_orders', count(*), 1 FROM clean_orders
UNION ALL SELECT 'silver_customers', count(*), 2 FROM clean_customers
UNION ALL SELECT 'gold_dim_customer', count(*), 2 FROM clean_customers
UNION ALL SELECT 'gold_fact_sales', count(*), 2 FROM ${summed_sales}
