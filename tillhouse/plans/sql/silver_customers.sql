WITH bronze_customers AS (FROM landed_customers)
FROM ${cleaned_customers}
