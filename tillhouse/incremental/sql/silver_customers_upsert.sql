WITH bronze_customers AS (FROM landed_customers UNION ALL FROM customer_feed)
FROM ${cleaned_customers}
