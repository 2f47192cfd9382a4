WITH fitted AS (
    SELECT
        category,
        count(*) AS order_count,
        count(DISTINCT discount) > 1 AS can_fit,
        if(can_fit, regr_slope(quantity, discount), NULL) AS slope,
        if(can_fit, regr_intercept(quantity, discount), NULL) AS intercept,
        if(can_fit AND count(DISTINCT quantity) > 1, regr_r2(quantity, discount), NULL) AS r_squared
    FROM ${silver_orders}
    WHERE discount BETWEEN 0 AND 1
    GROUP BY category
)
SELECT
    category,
    order_count,
    if(abs(slope) < 1e-12, 0, slope) AS slope,
    if(abs(intercept) < 1e-12, 0, intercept) AS intercept,
    if(abs(r_squared) < 1e-12, 0, r_squared) AS r_squared
FROM fitted
