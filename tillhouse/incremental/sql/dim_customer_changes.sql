WITH
    earlier AS ${gold_dim_customer},
    later AS ${stream_dim_customer}
SELECT later.*, 'insert' AS change_type, []::VARCHAR[] AS changed_columns
FROM later
ANTI JOIN earlier ON earlier.customer_id IS NOT DISTINCT FROM later.customer_id
UNION ALL
SELECT earlier.*, 'delete', []
FROM earlier
ANTI JOIN later ON earlier.customer_id IS NOT DISTINCT FROM later.customer_id
UNION ALL
SELECT
    later.*,
    'update',
    flatten([
        if(earlier.customer_name IS DISTINCT FROM later.customer_name, ['customer_name'], []),
        if(earlier.email IS DISTINCT FROM later.email, ['email'], []),
        if(earlier.city IS DISTINCT FROM later.city, ['city'], []),
        if(earlier.state IS DISTINCT FROM later.state, ['state'], []),
        if(earlier.loyalty_points IS DISTINCT FROM later.loyalty_points, ['loyalty_points'], []),
        if(earlier.status IS DISTINCT FROM later.status, ['status'], [])
    ]) AS changed
FROM later
JOIN earlier ON earlier.customer_id IS NOT DISTINCT FROM later.customer_id
WHERE len(changed) > 0
