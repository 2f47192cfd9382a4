WITH clean_orders AS ${silver_orders_upsert}, clean_customers AS ${silver_customers_upsert}
FROM ${summed_sales}
