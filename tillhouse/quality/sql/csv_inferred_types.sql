WITH
    loaded_lines AS (
        (WITH file_lines AS (FROM order_file_lines) SELECT 'orders' AS source, * FROM ${data_lines})
        UNION ALL
        (WITH file_lines AS (FROM ${customer_csv_lines}) SELECT 'customers' AS source, * FROM ${data_lines})
    ),
    declared AS (
        SELECT source, generate_subscripts(declared, 1)::INTEGER AS "position", unnest(declared) AS column_name
        FROM ${declared_columns}
    ),
    cells AS (
        SELECT *, fields["position"] AS cell, regexp_full_match(cell, '\s*[+-]?\d+\s*') AS is_whole
        FROM declared
        LEFT JOIN loaded_lines USING (source)
    )
SELECT
    source,
    "position",
    column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(cell AS INTEGER)) FILTER (is_whole) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS row_count,
    count(cell) AS filled_count
FROM cells
GROUP BY ALL
