WITH landed AS (
    SELECT c.* EXCLUDE (page_id, candle_no, symbol, fetched_at), c.symbol, base_currency, 'USDT' AS quote_currency
    FROM {{candle_page_parse}} c
    JOIN {{usdt_listing_map}} m ON m.symbol = c.symbol
    QUALIFY row_number() OVER (
        PARTITION BY base_currency, open_time ORDER BY fetched_at DESC, page_id DESC, candle_no DESC
    ) = 1
),
delivered AS (
    SELECT * REPLACE (
        open_time::TIMESTAMP AS open_time,
        close_time::TIMESTAMP AS close_time,
        trim(symbol, ' ') AS symbol,
        trim(base_currency, ' ') AS base_currency,
        trim(quote_currency, ' ') AS quote_currency
    )
    FROM raw_rates
)
SELECT * FROM landed
UNION ALL
SELECT * FROM delivered ANTI JOIN landed USING (base_currency, quote_currency, open_time)
