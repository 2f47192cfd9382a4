WITH RECURSIVE
    bronze_customers AS (FROM landed_customers),
    records AS (
        SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS dialled FROM ${valued_customers} WHERE customer_id != ''
    ),
    contacts AS (
        SELECT customer_id, lower(email) AS contact FROM records WHERE accepted
        UNION
        SELECT customer_id, dialled FROM records WHERE length(dialled) >= 7 AND trim(dialled, dialled[1]) != ''
    ),
    links AS (
        SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
        FROM contacts AS a
        JOIN contacts AS b USING (contact)
    ),
    reachable (customer_id, reached) AS (
        SELECT customer_id, customer_id FROM records
        UNION
        SELECT customer_id, other FROM reachable JOIN links ON one = reached
    )
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
