-- A letter per field gives its kind: s text, t time, i integer, d decimal.
WITH exports (target_table, kinds) AS (
    VALUES ('transactions', 'ssssstdd'), ('users', 'sitt'), ('rates', 'tdddddtdiddisss')
),
split AS (
    SELECT
        *,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM csv_lines
    JOIN exports ON starts_with(file_name, target_table || '_') AND ends_with(file_name, '.csv')
)
SELECT
    file_name,
    target_table,
    fields,
    CASE
        WHEN line_no = 1 OR line = '' THEN NULL
        WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') OR len(fields) != len(kinds)
            THEN 'bad_shape'
        WHEN list_bool_and([
            field IS NULL OR CASE kinds[place]
                WHEN 's' THEN true
                WHEN 'i' THEN regexp_full_match(field, '[+-]?\d+') AND TRY_CAST(field AS INTEGER) IS NOT NULL
                WHEN 'd' THEN regexp_full_match(field, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                    AND TRY_CAST(field AS DECIMAL(38, 10)) IS NOT NULL
                ELSE regexp_full_match(
                    field, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
                ) AND TRY_CAST(field AS TIMESTAMPTZ) IS NOT NULL
            END
            FOR field, place IN fields
        ]) THEN 'accepted'
        ELSE 'bad_value'
    END AS verdict
FROM split
