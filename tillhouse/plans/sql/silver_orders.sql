WITH bronze_orders AS (FROM landed_orders)
FROM ${cleaned_orders}
