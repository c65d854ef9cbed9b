SELECT
    file_name,
    target_table,
    count(verdict) AS data_lines,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'bad_value') AS bad_value
FROM {{judged_csv_lines}}
GROUP BY ALL
