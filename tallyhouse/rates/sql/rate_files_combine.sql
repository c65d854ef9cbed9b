WITH candle_texts AS (
    SELECT
        json_extract_string(line, ['symbol', 'base_currency', 'quote_currency']) AS pair,
        json_extract_string(line, [
            'open_time', 'open', 'high', 'low', 'close', 'volume', 'close_time', 'quote_asset_volume',
            'number_of_trades', 'taker_buy_base_asset_volume', 'taker_buy_quote_asset_volume', 'ignore'
        ]) AS candle
    FROM rate_file_lines
    WHERE ends_with(file_name, '_rates.json') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT * EXCLUDE (pair), pair[1] AS symbol, pair[2] AS base_currency, pair[3] AS quote_currency
FROM {{typed_candles}}
