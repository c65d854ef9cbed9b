SELECT
    fields[1]::TIMESTAMPTZ::TIMESTAMP AS open_time,
    fields[2]::DECIMAL(38, 10) AS open,
    fields[3]::DECIMAL(38, 10) AS high,
    fields[4]::DECIMAL(38, 10) AS low,
    fields[5]::DECIMAL(38, 10) AS close,
    fields[6]::DECIMAL(38, 10) AS volume,
    fields[7]::TIMESTAMPTZ::TIMESTAMP AS close_time,
    fields[8]::DECIMAL(38, 10) AS quote_asset_volume,
    fields[9]::INTEGER AS number_of_trades,
    fields[10]::DECIMAL(38, 10) AS taker_buy_base_asset_volume,
    fields[11]::DECIMAL(38, 10) AS taker_buy_quote_asset_volume,
    fields[12]::INTEGER AS "ignore",
    fields[13] AS symbol,
    fields[14] AS base_currency,
    fields[15] AS quote_currency
FROM {{judged_csv_lines}}
WHERE target_table = 'rates' AND verdict = 'accepted'
