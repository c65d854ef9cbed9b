WITH profiles AS (
    SELECT 'raw_users' AS table_name, *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM raw_users) UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_transactions', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM raw_transactions) UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_rates', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM raw_rates) UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
)
SELECT
    table_name,
    column_name,
    ifnull(len(texts), 0) AS row_count,
    ifnull(len(texts) - list_count(texts), 0) AS null_count,
    ifnull(list_unique(texts), 0)::BIGINT AS distinct_count,
    CASE WHEN regexp_matches(column_name, '_(at|time)$') THEN list_max(texts::TIMESTAMP[]) END AS latest_time,
    floor((epoch_us(TIMESTAMP '2025-05-01 02:00:00') - epoch_us(latest_time)) / 1e6)::BIGINT AS lag_seconds
FROM profiles
