SELECT customer_id, customer_name, email, city, state, loyalty_points, status
FROM ${silver_customers}
