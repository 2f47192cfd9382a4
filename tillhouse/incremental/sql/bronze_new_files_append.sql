SELECT
    file_id,
    ntile(2) OVER (ORDER BY file_id)::INTEGER AS run_no,
    if(copy_of IS NULL, 'loaded', 'skipped_copy') AS outcome,
    if(copy_of IS NULL, data_lines, 0) AS rows_loaded
FROM ${csv_file_audit}
WHERE source = 'customers'
