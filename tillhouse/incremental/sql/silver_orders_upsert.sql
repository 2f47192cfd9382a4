WITH bronze_orders AS (FROM landed_orders UNION ALL FROM order_feed)
FROM ${cleaned_orders}
