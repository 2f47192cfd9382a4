WITH measured AS (
    SELECT
        *,
        len(string_split(header, ','))::INTEGER AS header_fields,
        if(
            regexp_full_match(',' || replace(line_text, '\"', '__'), '(,("[^"]*"|[^",][^,]*)?)*'), len(fields), NULL
        )::INTEGER AS field_count
    FROM ${all_data_lines}
)
SELECT
    source,
    file_id,
    line_no,
    CASE
        WHEN field_count IS NULL THEN 'bad_quote'
        WHEN field_count < header_fields THEN 'too_few_fields'
        ELSE 'too_many_fields'
    END AS problem,
    field_count,
    header_fields,
    line_text
FROM measured
WHERE field_count IS DISTINCT FROM header_fields
