WITH known AS (SELECT trim(customer_id, ' ') AS id FROM landed_customers)
SELECT
    customer_id,
    CASE
        WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'no_id'
        WHEN customer_id IN (SELECT id FROM known) THEN 'customer_rejected'
        WHEN upper(trim(customer_id, ' ')) IN (SELECT upper(id) FROM known) THEN 'id_spelling'
        ELSE 'unknown_customer'
    END AS reason,
    count(*) AS order_count,
    sum(total_amount) AS revenue
FROM ${silver_orders}
ANTI JOIN ${silver_customers} USING (customer_id)
GROUP BY customer_id
