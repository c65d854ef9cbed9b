SELECT
    month_start,
    historical_kyc_level,
    row_number() OVER (
        PARTITION BY month_start, historical_kyc_level ORDER BY sum(usd_value_estimated) DESC, user_id
    )::INTEGER AS volume_rank,
    user_id,
    sum(usd_value_estimated) AS total_usd_volume,
    count(*) AS transaction_count
FROM {{completed_fact}}
WHERE usd_value_estimated IS NOT NULL
GROUP BY month_start, historical_kyc_level, user_id
QUALIFY volume_rank <= 10
