-- A record runs from a line that ends inside quotes to the first later line that would not end inside them too.
WITH
    masked AS (SELECT *, replace(line_text, '\"', '__') AS plain FROM order_file_lines),
    openers AS (FROM masked WHERE regexp_full_match(',' || plain, '(,("[^"]*"|[^",][^,]*)?)*,"[^"]*')),
    enders AS (FROM masked WHERE NOT regexp_full_match(',"' || plain, '(,("[^"]*"|[^",][^,]*)?)*,"[^"]*')),
    spans AS (
        SELECT a.file_id, a.line_no, b.line_no AS last_line
        FROM openers AS a
        ASOF JOIN enders AS b ON a.file_id = b.file_id AND a.line_no < b.line_no
        WHERE regexp_full_match(b.plain, '[^"]*"(,("[^"]*"|[^",][^,]*)?)*')
    ),
    file_lines AS (
        SELECT file_id, min(line_no) AS line_no, arg_min(line_text, line_no) AS line_text
        FROM order_file_lines
        WHERE regexp_matches(line_text, '[^\x00-\x20]')
        GROUP BY file_id
        UNION ALL
        SELECT s.file_id, s.line_no, string_agg(l.line_text, chr(10) ORDER BY l.line_no)
        FROM spans AS s
        JOIN order_file_lines AS l ON s.file_id = l.file_id AND l.line_no BETWEEN s.line_no AND s.last_line
        GROUP BY s.file_id, s.line_no, s.last_line
        HAVING count(*) = s.last_line - s.line_no + 1
    ),
    records AS (
        FROM ${placed_orders}
        JOIN spans USING (file_id, line_no)
        WHERE fits_header
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, last_line)
    )
SELECT r.* EXCLUDE (fits_header, last_line)
FROM records AS r
ANTI JOIN records AS earlier ON r.file_id = earlier.file_id AND r.line_no = earlier.last_line
