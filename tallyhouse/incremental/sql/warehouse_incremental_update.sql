WITH captured AS {{snapshot_users}}, corrected AS {{transactions_upsert}}, revised AS {{rates_upsert}}
SELECT
    table_name,
    date_trunc('month', dated)::DATE AS month_start,
    count(*) AS row_count,
    ifnull(sum(usd), 0)::DECIMAL(38, 6) AS usd_total,
    if(starts_with(table_name, 'agg_'), max(active_users), count(DISTINCT user_id)) AS user_count
FROM (
    WITH user_snapshots AS (SELECT * FROM captured),
        raw_transactions AS (SELECT * FROM corrected),
        raw_rates AS (SELECT * FROM revised)
    SELECT 'int_transactions_with_usd', created_at, usd_value_estimated, user_id, NULL::BIGINT
        FROM {{int_transactions_with_usd}}
    UNION ALL SELECT 'fct_transactions', created_at, usd_value_estimated, user_id, NULL FROM {{fct_transactions}}
    UNION ALL SELECT 'transactions_with_historical_kyc', created_at, usd_value_estimated, user_id, NULL
        FROM {{transactions_with_historical_kyc}}
    UNION ALL SELECT 'dim_users', last_transaction_date, total_usd_volume, user_id, NULL FROM {{dim_users}}
    UNION ALL SELECT 'agg_daily_transactions', transaction_date, total_usd_volume, NULL, NULL
        FROM {{agg_daily_transactions}}
    UNION ALL SELECT 'agg_monthly_volume', month, total_usd_volume, NULL, active_users FROM {{agg_monthly_volume}}
) measured (table_name, dated, usd, user_id, active_users)
GROUP BY table_name, month_start
