WITH clean_orders AS ${silver_orders}, clean_customers AS ${silver_customers}
FROM ${summed_sales}
