WITH prices AS {{hourly_prices}},
spans AS (SELECT base_currency, min(hour_start) AS first_hour FROM prices GROUP BY ALL),
grid AS (
    SELECT
        base_currency,
        unnest(generate_series(first_hour, (SELECT max(hour_start) FROM prices), INTERVAL 1 HOUR)) AS hour_start
    FROM spans
)
SELECT g.*, p.close_rate, date_diff('hour', p.hour_start, g.hour_start) AS age_hours
FROM grid g
ASOF JOIN prices p ON p.base_currency = g.base_currency AND g.hour_start >= p.hour_start
