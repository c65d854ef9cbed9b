SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    historical_kyc_level,
    current_kyc_level,
    count(*) AS transaction_count,
    count(DISTINCT user_id) AS user_count,
    ifnull(sum(usd_value_estimated), 0) AS total_usd_volume
FROM {{transactions_with_historical_kyc}}
GROUP BY ALL
