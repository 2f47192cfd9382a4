WITH bronze_orders AS (FROM order_feed)
FROM ${cleaned_orders}
