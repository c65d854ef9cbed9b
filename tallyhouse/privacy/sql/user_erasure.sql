WITH fresh AS {{snapshot_users}},
due AS (
    SELECT DISTINCT trim(user_id, ' ') AS due_id
    FROM erasure_requests
    WHERE requested_at::TIMESTAMP <= TIMESTAMP '2025-05-01 02:00:00'
)
SELECT
    table_name,
    ifnull('erased-' || sha256('erasure-1:' || due_id), stored_id) AS user_id,
    due_id IS NOT NULL AS erased,
    count(*) AS row_count,
    sum(usd)::DECIMAL(38, 6) AS usd_total
FROM (
    WITH user_snapshots AS (SELECT * FROM fresh)
    SELECT 'fct_transactions', user_id, usd_value_estimated FROM {{fct_transactions}}
    UNION ALL SELECT 'stg_users', user_id, NULL FROM {{stg_users}}
    UNION ALL SELECT 'stg_transactions', user_id, NULL FROM {{stg_transactions}}
    UNION ALL SELECT 'snapshot_users', user_id, NULL FROM user_snapshots
    UNION ALL SELECT 'int_transactions_with_usd', user_id, usd_value_estimated FROM {{int_transactions_with_usd}}
    UNION ALL SELECT 'int_user_kyc_history', user_id, NULL FROM {{int_user_kyc_history}}
    UNION ALL SELECT 'dim_users', user_id, total_usd_volume FROM {{dim_users}}
    UNION ALL SELECT 'transactions_with_historical_kyc', user_id, usd_value_estimated
        FROM {{transactions_with_historical_kyc}}
) measured (table_name, stored_id, usd)
LEFT JOIN due ON due_id = stored_id
GROUP BY ALL
