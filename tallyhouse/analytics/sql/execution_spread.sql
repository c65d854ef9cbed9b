WITH prices AS {{hourly_prices}},
priced AS (
    SELECT
        t.*,
        source_amount::DOUBLE * s.close_rate::DOUBLE AS paid,
        destination_amount::DOUBLE * d.close_rate::DOUBLE AS received
    FROM {{completed_trades}} t
    JOIN prices s ON s.base_currency = source_currency AND s.hour_start = date_trunc('hour', created_at)
    JOIN prices d ON d.base_currency = destination_currency AND d.hour_start = date_trunc('hour', created_at)
    WHERE source_amount > 0 AND destination_amount > 0 AND source_currency != destination_currency
)
SELECT
    created_at::DATE AS transaction_date,
    source_currency,
    destination_currency,
    count(*) AS trade_count,
    sum(paid) AS paid_usd,
    sum(received) AS received_usd,
    sum(received) / sum(paid) AS payout_ratio,
    min(received / paid) AS worst_ratio
FROM priced
GROUP BY ALL
