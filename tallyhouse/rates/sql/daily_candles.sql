WITH kept AS (
    SELECT * FROM {{stg_rates}}
    WHERE base_currency IS NOT NULL AND quote_currency IS NOT NULL AND open_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY base_currency, quote_currency, open_time
        ORDER BY volume DESC, close_rate DESC, open_rate DESC, high_rate DESC, low_rate DESC
    ) = 1
)
SELECT
    base_currency,
    quote_currency,
    open_time::DATE AS candle_date,
    first(open_rate ORDER BY open_time) FILTER (open_rate IS NOT NULL) AS open_rate,
    max(high_rate) AS high_rate,
    min(low_rate) AS low_rate,
    last(close_rate ORDER BY open_time) FILTER (close_rate IS NOT NULL) AS close_rate,
    sum(volume) AS volume,
    count(*) AS candle_count
FROM kept
GROUP BY ALL
