WITH prices AS (SELECT *, hour_start + INTERVAL 1 HOUR AS known_at FROM {{hourly_prices}}),
chosen AS (
    SELECT
        t.*,
        CASE
            WHEN source_amount IS NOT NULL AND s.known_at >= created_at - INTERVAL 24 HOUR
                THEN {'currency': source_currency, 'hour': s.hour_start, 'usd': source_amount * s.close_rate}
            WHEN destination_amount IS NOT NULL AND d.known_at >= created_at - INTERVAL 24 HOUR
                THEN {'currency': destination_currency, 'hour': d.hour_start, 'usd': destination_amount * d.close_rate}
        END AS side
    FROM {{stg_transactions}} t
    ASOF LEFT JOIN prices s ON s.base_currency = source_currency AND created_at >= s.known_at
    ASOF LEFT JOIN prices d ON d.base_currency = destination_currency AND created_at >= d.known_at
)
SELECT
    txn_id,
    user_id,
    created_at,
    side.currency AS priced_currency,
    side.hour AS rate_hour,
    round(side.usd, 6)::DECIMAL(38, 6) AS usd_value
FROM chosen
