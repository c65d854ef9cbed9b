SELECT
    open_time::TIMESTAMP AS open_time,
    close_time::TIMESTAMP AS close_time,
    COLUMNS('^(open|high|low|close)$') AS '\1_rate',
    volume,
    trim(COLUMNS('^(symbol|base_currency|quote_currency)$'), ' ') AS '\1',
    TIMESTAMP '2025-05-01 02:00:00' AS loaded_at
FROM raw_rates
