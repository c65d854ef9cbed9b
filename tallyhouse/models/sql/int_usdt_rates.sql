-- DuckDB divides decimals as doubles, so the inverse is worked out in whole units of the last place.
WITH quotes AS (
    SELECT *, nullif(replace(abs(close_rate)::VARCHAR, '.', '')::HUGEINT, 0) AS units
    FROM {{stg_rates}}
    WHERE quote_currency = 'USDT'
),
inverted AS (
    SELECT *, sign(close_rate) * ((('1' || repeat('0', 37))::HUGEINT + units // 2) // units) AS inverse_units
    FROM quotes
)
SELECT
    open_time AS hour_start,
    base_currency,
    close_rate,
    inverse_units::DECIMAL(38, 0) * 0.000000000000000000000000001 AS usdt_to_base_rate,
    ifnull(usdt_to_base_rate, 1)::DECIMAL(38, 27) AS effective_usdt_rate
FROM inverted
