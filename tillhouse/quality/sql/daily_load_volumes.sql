WITH
    loaded AS (SELECT make_timestamp(epoch_us(ingest_timestamp))::DATE AS load_date, 1 AS one FROM landed_orders),
    calendar AS (
        SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date FROM loaded
    ),
    counted AS (SELECT load_date, count(one) AS row_count FROM calendar LEFT JOIN loaded USING (load_date) GROUP BY ALL)
SELECT
    d.load_date,
    d.row_count,
    median(earlier.row_count) AS usual_rows,
    CASE
        WHEN d.row_count = 0 THEN 'missing'
        WHEN d.row_count * 2 < usual_rows THEN 'low'
        WHEN d.row_count > usual_rows * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM counted AS d
LEFT JOIN counted AS earlier ON d.load_date - earlier.load_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.load_date, d.row_count
