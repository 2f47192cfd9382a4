-- The lines of file_lines that hold data, each with its file's header and its field values.
SELECT
    *,
    [
        CASE
            WHEN field = '"' OR NOT starts_with(field, '"') THEN nullif(field, '')
            ELSE nullif(replace(regexp_extract(field, '^"((?:\\"|[^"])*)', 1), '\"', '"'), '')
        END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*"?[^,]*|[^,]*)', 1)
    ] AS fields
FROM (
    SELECT *, first(line_text) OVER file AS header
    FROM file_lines
    WHERE regexp_matches(line_text, '[^\x00-\x20]')
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
)
