WITH
    order_days AS (SELECT DISTINCT order_date FROM ${silver_orders} WHERE order_date IS NOT NULL),
    calendar AS (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
        FROM order_days
    )
SELECT
    calendar_date,
    strftime(calendar_date, '%Y%m%d')::INTEGER AS date_key,
    year(calendar_date)::INTEGER AS "year",
    quarter(calendar_date)::INTEGER AS "quarter",
    month(calendar_date)::INTEGER AS "month",
    day(calendar_date)::INTEGER AS "day",
    isodow(calendar_date)::INTEGER AS day_of_week,
    week(calendar_date)::INTEGER AS iso_week,
    calendar_date IN (FROM order_days) AS has_orders
FROM calendar
