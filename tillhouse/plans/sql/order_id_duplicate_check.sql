SELECT stage, count(one) AS row_count, count(order_id) AS id_count, count(DISTINCT order_id) AS distinct_ids
FROM (VALUES ('before'), ('after')) AS stages (stage)
LEFT JOIN (
    SELECT 'before' AS stage, order_id, 1 AS one FROM landed_orders
    UNION ALL
    SELECT DISTINCT 'after', order_id, 1 FROM landed_orders
) USING (stage)
GROUP BY stage
