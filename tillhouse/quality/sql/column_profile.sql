WITH
    cells AS (
        SELECT 'landed_orders' AS table_name, column_name, cell
        FROM landed_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE ingest_timestamp)))
        UNION ALL
        SELECT 'landed_customers', column_name, cell
        FROM landed_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE ingest_timestamp)))
    ),
    counted AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS times FROM cells)
SELECT
    table_name,
    column_name,
    count(times) AS row_count,
    count(times) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') != '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY times DESC, cell) AS top_value,
    coalesce(max(times), 0) AS top_count
FROM (SELECT table_name, unnest(declared) AS column_name FROM ${declared_columns})
LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
