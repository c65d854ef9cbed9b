WITH fresh AS {{snapshot_users}}
SELECT
    schema_name,
    table_name,
    column_name,
    CASE figures.kind
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(figures.kind)
    END AS data_type,
    figures.total AS row_count,
    figures.total - figures.filled AS null_count
FROM (
    WITH user_snapshots AS (SELECT * FROM fresh)
    SELECT 'raw', 'users', *
        FROM (WITH described AS (FROM raw_users) FROM {{described_columns}})
    UNION ALL SELECT 'raw', 'transactions', *
        FROM (WITH described AS (FROM raw_transactions) FROM {{described_columns}})
    UNION ALL SELECT 'raw', 'rates', *
        FROM (WITH described AS (FROM raw_rates) FROM {{described_columns}})
    UNION ALL SELECT 'staging', 'stg_users', *
        FROM (WITH described AS {{stg_users}} FROM {{described_columns}})
    UNION ALL SELECT 'staging', 'stg_transactions', *
        FROM (WITH described AS {{stg_transactions}} FROM {{described_columns}})
    UNION ALL SELECT 'staging', 'stg_rates', *
        FROM (WITH described AS {{stg_rates}} FROM {{described_columns}})
    UNION ALL SELECT 'snapshots', 'snapshot_users', *
        FROM (WITH described AS (FROM user_snapshots) FROM {{described_columns}})
    UNION ALL SELECT 'intermediate', 'int_usdt_rates', *
        FROM (WITH described AS {{int_usdt_rates}} FROM {{described_columns}})
    UNION ALL SELECT 'intermediate', 'int_transactions_with_usd', *
        FROM (WITH described AS {{int_transactions_with_usd}} FROM {{described_columns}})
    UNION ALL SELECT 'intermediate', 'int_user_kyc_history', *
        FROM (WITH described AS {{int_user_kyc_history}} FROM {{described_columns}})
    UNION ALL SELECT 'marts', 'fct_transactions', *
        FROM (WITH described AS {{fct_transactions}} FROM {{described_columns}})
    UNION ALL SELECT 'marts', 'dim_users', *
        FROM (WITH described AS {{dim_users}} FROM {{described_columns}})
    UNION ALL SELECT 'marts', 'agg_daily_transactions', *
        FROM (WITH described AS {{agg_daily_transactions}} FROM {{described_columns}})
    UNION ALL SELECT 'marts', 'agg_monthly_volume', *
        FROM (WITH described AS {{agg_monthly_volume}} FROM {{described_columns}})
    UNION ALL SELECT 'marts', 'transactions_with_historical_kyc', *
        FROM (WITH described AS {{transactions_with_historical_kyc}} FROM {{described_columns}})
) measured (schema_name, table_name, column_name, figures)
