WITH
    files AS (
        SELECT source, file_id, list(line_text ORDER BY line_no) AS lines
        FROM (
            SELECT 'orders' AS source, * FROM order_file_lines
            UNION ALL
            SELECT 'customers', * FROM customer_file_lines
        )
        GROUP BY ALL
    ),
    filled AS (SELECT *, [line FOR line IN lines IF trim(line, ' ') != ''] AS filled FROM files),
    headed AS (
        SELECT *, [lower(trim(piece, ' ')) FOR piece IN string_split(replace(filled[1], '"', ''), ',')] AS heads
        FROM filled
    )
SELECT
    source,
    file_id,
    CASE
        WHEN heads IS NULL THEN 'none'
        WHEN heads = declared THEN 'match'
        WHEN list_sort(heads) = list_sort(declared) THEN 'reordered'
        ELSE 'different'
    END AS header_state,
    [head FOR head IN declared IF NOT list_contains(coalesce(heads, []), head)] AS missing_columns,
    [head FOR head IN coalesce(heads, []) IF NOT list_contains(declared, head)] AS extra_columns,
    greatest(len(filled) - 1, 0) AS data_lines,
    nullif(min(file_id) OVER (PARTITION BY source, lines), file_id) AS copy_of
FROM headed
JOIN ${declared_columns} USING (source)
