SELECT * FROM (
    SELECT 'stg_transactions', 'staging', false, count(*) FROM {{stg_transactions}}
    UNION ALL SELECT 'stg_rates', 'staging', false, count(*) FROM {{stg_rates}}
    UNION ALL SELECT 'int_usdt_rates', 'intermediate', false, count(*) FROM {{int_usdt_rates}}
    UNION ALL SELECT 'int_transactions_with_usd', 'intermediate', false, count(*) FROM {{int_transactions_with_usd}}
    UNION ALL SELECT 'int_user_kyc_history', 'intermediate', false, count(*) FROM {{int_user_kyc_history}}
    UNION ALL SELECT 'fct_transactions', 'marts', false, count(*) FROM {{fct_transactions}}
    UNION ALL SELECT 'agg_daily_transactions', 'marts', true, count(*) FROM {{agg_daily_transactions}}
    UNION ALL SELECT 'agg_monthly_volume', 'marts', true, count(*) FROM {{agg_monthly_volume}}
) measured (table_name, layer, selected, row_count)
