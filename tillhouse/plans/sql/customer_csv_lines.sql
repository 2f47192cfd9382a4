-- In customer files a line of control characters is a row, and an opening quote that ends its line is an empty field.
SELECT
    file_id,
    line_no,
    CASE
        WHEN regexp_full_match(',' || replace(line_text, '\"', '__'), '(,("[^"]*"|[^",][^,]*)?)*,"')
            THEN line_text || '"'
        WHEN regexp_full_match(line_text, ' *[\x00-\x1F][\x00-\x20]*') THEN '"' || line_text || '"'
        ELSE line_text
    END AS line_text
FROM customer_file_lines
