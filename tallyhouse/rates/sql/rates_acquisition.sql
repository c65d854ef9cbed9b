WITH plan AS {{rate_fetch_plan}},
usdt_hours AS (SELECT unnest(range(range_start, range_end, INTERVAL 1 HOUR)) AS hour FROM plan WHERE currency = 'USDT')
SELECT
    c.* EXCLUDE (page_id, candle_no, symbol, fetched_at), p.symbol, currency AS base_currency, 'USDT' AS quote_currency
FROM {{candle_page_parse}} c
JOIN plan p ON p.symbol = c.symbol AND open_time >= range_start AND open_time < range_end
WHERE currency != 'USDT'
QUALIFY row_number() OVER (PARTITION BY currency, open_time ORDER BY fetched_at DESC, page_id DESC, candle_no DESC) = 1
UNION ALL
SELECT hour, 1, 1, 1, 1, 0, hour + INTERVAL 3599 SECOND, 0, 0, 0, 0, 0, 'USDTUSDT', 'USDT', 'USDT' FROM usdt_hours
