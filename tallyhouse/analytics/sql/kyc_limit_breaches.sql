WITH limited AS (
    SELECT rolling.*, fact.usd_value_estimated, daily_limit_usd
    FROM {{user_rolling_24h_volume}} rolling
    JOIN {{completed_fact}} fact ON fact.txn_id IS NOT DISTINCT FROM rolling.txn_id
    JOIN kyc_limits ON kyc_level = rolling.historical_kyc_level
    WHERE daily_limit_usd IS NOT NULL
        AND valid_from::TIMESTAMP <= rolling.created_at
        AND (valid_to IS NULL OR rolling.created_at < valid_to::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY rolling.txn_id ORDER BY valid_from DESC, daily_limit_usd) = 1
)
SELECT
    txn_id, user_id, created_at, historical_kyc_level, usd_value_estimated, usd_24h, daily_limit_usd,
    (usd_24h - daily_limit_usd)::DECIMAL(38, 6) AS excess_usd,
    usd_24h - ifnull(usd_value_estimated, 0) <= daily_limit_usd AS crosses_limit
FROM limited
WHERE usd_24h > daily_limit_usd
