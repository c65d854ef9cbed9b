WITH fresh AS {{snapshot_users}}
SELECT table_name, layer, row_count, usd_total::DECIMAL(38, 6) AS usd_total
FROM (
    WITH user_snapshots AS (SELECT * FROM fresh)
    SELECT 'stg_users', 'staging', count(*), NULL FROM {{stg_users}}
    UNION ALL SELECT 'stg_transactions', 'staging', count(*), NULL FROM {{stg_transactions}}
    UNION ALL SELECT 'stg_rates', 'staging', count(*), NULL FROM {{stg_rates}}
    UNION ALL SELECT 'snapshot_users', 'snapshots', count(*), NULL FROM user_snapshots
    UNION ALL SELECT 'int_usdt_rates', 'intermediate', count(*), NULL FROM {{int_usdt_rates}}
    UNION ALL SELECT 'int_transactions_with_usd', 'intermediate', count(*), sum(usd_value_estimated)
        FROM {{int_transactions_with_usd}}
    UNION ALL SELECT 'int_user_kyc_history', 'intermediate', count(*), NULL FROM {{int_user_kyc_history}}
    UNION ALL SELECT 'fct_transactions', 'marts', count(*), sum(usd_value_estimated) FROM {{fct_transactions}}
    UNION ALL SELECT 'dim_users', 'marts', count(*), sum(total_usd_volume) FROM {{dim_users}}
    UNION ALL SELECT 'agg_daily_transactions', 'marts', count(*), sum(total_usd_volume) FROM {{agg_daily_transactions}}
    UNION ALL SELECT 'agg_monthly_volume', 'marts', count(*), sum(total_usd_volume) FROM {{agg_monthly_volume}}
    UNION ALL SELECT 'transactions_with_historical_kyc', 'marts', count(*), sum(usd_value_estimated)
        FROM {{transactions_with_historical_kyc}}
) measured (table_name, layer, row_count, usd_total)
