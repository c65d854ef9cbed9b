SELECT
    txn_id, user_id, status, source_currency, destination_currency, fact.created_at, usd_value_estimated,
    historical_kyc_level,
    kyc_level AS current_kyc_level,
    if(historical_kyc_level IS DISTINCT FROM kyc_level, 'changed', 'unchanged') AS kyc_change_status,
    kyc_version
FROM {{completed_fact}} fact
JOIN {{stg_users}} USING (user_id)
