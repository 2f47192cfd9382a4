WITH versioned AS (
    SELECT
        *,
        [
            order_date, customer_id, product_id, product_name, category, quantity, unit_price, discount,
            total_amount, payment_method, store_location, order_status
        ] AS content,
        ingest_timestamp = max(ingest_timestamp) OVER (PARTITION BY order_id) AS is_latest
    FROM landed_orders
    WHERE order_id IS NOT NULL
)
SELECT
    order_id,
    count(*) AS copies,
    count(DISTINCT content) AS versions,
    count(DISTINCT ingest_timestamp) AS loads,
    flatten([
        if(count(DISTINCT [order_date]) > 1, ['order_date'], []),
        if(count(DISTINCT [customer_id]) > 1, ['customer_id'], []),
        if(count(DISTINCT [product_id]) > 1, ['product_id'], []),
        if(count(DISTINCT [product_name]) > 1, ['product_name'], []),
        if(count(DISTINCT [category]) > 1, ['category'], []),
        if(count(DISTINCT [quantity]) > 1, ['quantity'], []),
        if(count(DISTINCT [unit_price]) > 1, ['unit_price'], []),
        if(count(DISTINCT [discount]) > 1, ['discount'], []),
        if(count(DISTINCT [total_amount]) > 1, ['total_amount'], []),
        if(count(DISTINCT [payment_method]) > 1, ['payment_method'], []),
        if(count(DISTINCT [store_location]) > 1, ['store_location'], []),
        if(count(DISTINCT [order_status]) > 1, ['order_status'], [])
    ]) AS differing_columns,
    count(DISTINCT content) FILTER (is_latest) > 1 AS tied_latest
FROM versioned
GROUP BY order_id
HAVING count(*) > 1
