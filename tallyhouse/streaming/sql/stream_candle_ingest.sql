SELECT symbol, open_time, open, high, low, close, volume, page_id, fetched_at
FROM {{candle_page_parse}}
QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at DESC, page_id DESC, candle_no DESC) = 1
