WITH prices AS {{hourly_prices}},
candidates AS (
    SELECT
        t.*,
        round(source_amount * s.close_rate, 6) AS by_source,
        round(destination_amount * d.close_rate, 6) AS by_destination,
        round(coalesce(
            CASE WHEN source_currency = 'USDT' THEN source_amount END,
            CASE WHEN destination_currency = 'USDT' THEN destination_amount END
        ), 6) AS face_value
    FROM {{stg_transactions}} t
    LEFT JOIN prices s ON s.base_currency = source_currency AND s.hour_start = date_trunc('hour', created_at)
    LEFT JOIN prices d ON d.base_currency = destination_currency AND d.hour_start = date_trunc('hour', created_at)
)
SELECT
    txn_id,
    user_id,
    status,
    created_at,
    coalesce(by_source, by_destination, face_value)::DECIMAL(38, 6) AS usd_value,
    CASE
        WHEN by_source IS NOT NULL THEN 'source_rate'
        WHEN by_destination IS NOT NULL THEN 'destination_rate'
        WHEN face_value IS NOT NULL THEN 'direct_usdt'
        ELSE 'unknown'
    END AS method
FROM candidates
