SELECT
    column_name,
    regexp_replace(regexp_replace(raw_value, '\d', '9', 'g'), '\pL+', 'a', 'g') AS shape,
    count(*) AS row_count,
    count(*) FILTER (is_lost) AS lost_rows
FROM ${judged_values}
GROUP BY ALL
