WITH RECURSIVE quotes AS (
    SELECT open_time AS hour_start, base_currency, quote_currency, max(close_rate)::DOUBLE AS price
    FROM {{stg_rates}}
    WHERE base_currency != quote_currency AND open_time = date_trunc('hour', open_time) AND close_rate > 0
    GROUP BY ALL
),
links AS (
    SELECT hour_start, currency, via_currency, arg_min(worth, preference) AS worth
    FROM (
        SELECT hour_start, base_currency, quote_currency, price, 1 FROM quotes
        UNION ALL
        SELECT hour_start, quote_currency, base_currency, 1 / price, 2 FROM quotes
    ) both_ways (hour_start, currency, via_currency, worth, preference)
    GROUP BY ALL
),
walks (hour_start, path, price) AS (
    SELECT DISTINCT hour_start, ['USDT'], 1::DOUBLE FROM quotes
    UNION ALL
    SELECT w.hour_start, list_prepend(l.currency, w.path), l.worth * w.price
    FROM walks w
    JOIN links l ON l.hour_start = w.hour_start AND l.via_currency = w.path[1]
    WHERE NOT list_contains(w.path, l.currency)
)
SELECT hour_start, path[1] AS currency, (len(path) - 1)::INTEGER AS hops, path[2] AS via_currency, price AS usdt_price
FROM walks
WHERE len(path) > 1
QUALIFY row_number() OVER (PARTITION BY hour_start, path[1] ORDER BY len(path), path) = 1
