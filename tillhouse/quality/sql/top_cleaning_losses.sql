SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value)::INTEGER AS place,
    raw_value,
    count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS column_losses
FROM ${judged_values}
WHERE is_lost
GROUP BY column_name, raw_value
QUALIFY place <= 20
