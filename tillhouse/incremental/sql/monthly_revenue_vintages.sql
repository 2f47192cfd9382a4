-- Silver is rebuilt as of the end of every load month, and compared with the rebuild before it.
WITH
    bronze_orders AS (FROM landed_orders UNION ALL FROM order_feed),
    versions AS (
        SELECT *, date_trunc('month', make_timestamp(epoch_us(ingest_timestamp)))::DATE AS loaded_in
        FROM ${valued_orders}
    ),
    load_months AS (
        SELECT loaded_in AS load_month, lead(loaded_in) OVER (ORDER BY loaded_in) AS next_month
        FROM versions
        GROUP BY loaded_in
    ),
    known AS (
        SELECT *, date_trunc('month', clean_date)::DATE AS order_month, coalesce(clean_total, 0) AS amount
        FROM versions
        JOIN load_months ON loaded_in <= load_month
        QUALIFY row_number() OVER (PARTITION BY load_month, order_id ORDER BY version_place) = 1 AND accepted
    ),
    compared AS (
        SELECT order_month, load_month, amount, sum(side) AS moved, max(side) = 1 AS is_known
        FROM (
            SELECT order_month, load_month, order_id, loaded_in, amount, 1 AS side FROM known
            UNION ALL
            SELECT order_month, next_month, order_id, loaded_in, amount, -1 FROM known WHERE next_month IS NOT NULL
        )
        GROUP BY order_month, load_month, order_id, loaded_in, amount
    )
SELECT
    order_month,
    load_month,
    sum(moved)::BIGINT AS order_change,
    round(sum(moved * amount), 4) AS revenue_change,
    count(*) FILTER (is_known) AS order_count,
    round(sum(if(is_known, amount, 0)), 4) AS revenue
FROM compared
GROUP BY order_month, load_month
HAVING order_change != 0 OR revenue_change != 0
