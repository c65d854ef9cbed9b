SELECT base_currency, open_time AS hour_start, max(close_rate) AS close_rate
FROM {{stg_rates}}
WHERE quote_currency = 'USDT'
    AND base_currency IS NOT NULL
    AND open_time = date_trunc('hour', open_time)
    AND close_rate > 0
GROUP BY ALL
