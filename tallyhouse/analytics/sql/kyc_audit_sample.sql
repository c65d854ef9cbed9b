SELECT
    txn_id, month_start, historical_kyc_level, user_id, created_at, usd_value_estimated,
    count(*) OVER stratum AS stratum_size,
    count(*) OVER stratum / least(count(*) OVER stratum, 25) AS weight
FROM {{completed_fact}}
WHERE txn_id IS NOT NULL
WINDOW stratum AS (PARTITION BY month_start, historical_kyc_level)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit-1:' || txn_id), txn_id) <= 25
