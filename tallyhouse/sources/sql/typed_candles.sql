-- The rows of `candle_texts`, with the twelve texts in `candle` as typed columns.
SELECT
    * EXCLUDE (candle, numbers),
    epoch_ms(TRY_CAST(if(numbers[1] % 1 = 0, numbers[1], NULL) AS BIGINT)) AS open_time,
    numbers[2] AS open,
    numbers[3] AS high,
    numbers[4] AS low,
    numbers[5] AS close,
    numbers[6] AS volume,
    epoch_ms(TRY_CAST(if(numbers[7] % 1 = 0, numbers[7], NULL) AS BIGINT)) AS close_time,
    numbers[8] AS quote_asset_volume,
    TRY_CAST(if(numbers[9] % 1 = 0, numbers[9], NULL) AS INTEGER) AS number_of_trades,
    numbers[10] AS taker_buy_base_asset_volume,
    numbers[11] AS taker_buy_quote_asset_volume,
    TRY_CAST(if(numbers[12] % 1 = 0, numbers[12], NULL) AS INTEGER) AS "ignore"
FROM (SELECT *, [TRY_CAST(text AS DECIMAL(38, 10)) FOR text IN candle] AS numbers FROM candle_texts)
