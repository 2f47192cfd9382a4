SELECT
    "Year" AS "year",
    category,
    state,
    grouping("Year") = 1 AS all_years,
    grouping(category) = 1 AS all_categories,
    grouping(state) = 1 AS all_states,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customers,
    sum(quantity)::BIGINT AS units,
    sum(total_amount) AS revenue
FROM (SELECT * REPLACE (upper(state) AS state) FROM ${sales_enriched})
GROUP BY CUBE ("Year", category, state)
HAVING count(*) > 0
