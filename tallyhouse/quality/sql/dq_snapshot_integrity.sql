WITH spans AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        user_id,
        snapshot_valid_from AS starts,
        ifnull(snapshot_valid_to, TIMESTAMP 'infinity') AS ends
    FROM {{stored_snapshots}}
    WHERE user_id IS NOT NULL
),
overlapping AS (
    SELECT a.row_id
    FROM spans a
    JOIN spans b ON a.user_id = b.user_id AND a.row_id != b.row_id
    WHERE a.starts < a.ends AND b.starts < b.ends AND a.starts < b.ends AND b.starts < a.ends
)
SELECT
    user_id,
    count(*) AS versions,
    count(*) FILTER (isinf(ends)) AS open_rows,
    count(*) FILTER (starts IS NULL OR starts > ends) AS invalid_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM overlapping)) AS overlapping_rows
FROM spans
GROUP BY user_id
HAVING open_rows > 1 OR invalid_rows > 0 OR overlapping_rows > 0
