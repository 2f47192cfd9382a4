WITH bronze_orders AS (FROM landed_orders)
SELECT
    valued.category AS raw_category, clean_category AS category, count(*) AS row_count,
    count(*) OVER (PARTITION BY clean_category) AS spellings
FROM ${valued_orders} AS valued
GROUP BY valued.category, clean_category
