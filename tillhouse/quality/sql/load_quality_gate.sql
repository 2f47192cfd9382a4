WITH bronze_orders AS (FROM landed_orders)
SELECT
    ingest_timestamp,
    count(*) AS row_count,
    count(*) FILTER (coalesce(trim(order_id, ' '), '') = '') AS missing_ids,
    count(*) FILTER (clean_date IS NULL) AS bad_dates,
    count(*) FILTER (NOT accepted) AS bad_quantities,
    count(*) FILTER (clean_price IS NULL) AS bad_prices,
    count(*) FILTER (clean_discount IS NULL) AS bad_discounts,
    if(5 * greatest(missing_ids, bad_dates, bad_quantities, bad_prices, bad_discounts) > row_count, 'hold', 'pass')
        AS verdict
FROM ${valued_orders}
GROUP BY ingest_timestamp
