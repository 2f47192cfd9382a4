WITH
    sales AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS spent FROM ${silver_orders} GROUP BY ALL),
    people AS (
        SELECT
            cluster_id,
            cluster_size,
            first(c ORDER BY c.ingest_timestamp DESC, c.customer_id) AS master,
            coalesce(sum(loyalty_points), 0)::BIGINT AS loyalty_points,
            coalesce(sum(orders), 0)::BIGINT AS order_count,
            coalesce(sum(spent), 0) AS revenue
        FROM ${customer_identity_clusters} AS ids
        LEFT JOIN ${silver_customers} AS c ON c.customer_id = ids.customer_id
        LEFT JOIN sales ON sales.customer_id = ids.customer_id
        GROUP BY cluster_id, cluster_size
    )
SELECT
    cluster_id, cluster_size, master.customer_id AS master_id, master.customer_name AS customer_name,
    master.email AS email, loyalty_points, order_count, revenue
FROM people
