SELECT
    txn_id, user_id, created_at, historical_kyc_level,
    count(*) OVER period AS count_24h,
    ifnull(sum(usd_value_estimated) OVER period, 0) AS usd_24h
FROM {{completed_fact}}
WINDOW period AS (PARTITION BY user_id ORDER BY epoch_us(created_at) RANGE 86399999999 PRECEDING)
