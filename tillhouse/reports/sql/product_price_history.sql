WITH
    monthly AS (
        SELECT product_id, date_trunc('month', order_date)::DATE AS valid_from, unit_price AS list_price
        FROM ${silver_orders}
        ANTI JOIN ${unit_price_outliers} USING (product_id, unit_price)
        WHERE product_id IS NOT NULL
            AND unit_price > 0
            AND make_timestamp(epoch_us(ingest_timestamp))::DATE - order_date BETWEEN 0 AND 1000
        GROUP BY product_id, valid_from, list_price
        QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY count(*) DESC, list_price) = 1
    ),
    compared AS (
        SELECT *, lag(list_price) OVER (PARTITION BY product_id ORDER BY valid_from) AS price_before FROM monthly
    )
SELECT
    product_id, (row_number() OVER months)::INTEGER AS version_no, list_price, price_before, valid_from,
    lead(valid_from) OVER months AS valid_to
FROM compared
WHERE list_price IS DISTINCT FROM price_before
WINDOW months AS (PARTITION BY product_id ORDER BY valid_from)
