-- After 400 steps the starting value weighs less than 1e-18, so the recursion may start there.
WITH smoothed AS (
    SELECT
        *,
        list_reduce(
            list(close_rate::DOUBLE) OVER (PARTITION BY base_currency ORDER BY hour_start ROWS 400 PRECEDING),
            lambda trend, price: 0.1 * price + 0.9 * trend
        ) AS smoothed_rate
    FROM {{hourly_prices}}
)
SELECT
    *,
    ifnull(abs(close_rate::DOUBLE - lag(smoothed_rate) OVER hours) > 0.05 * lag(smoothed_rate) OVER hours, false)
        AS is_outlier
FROM smoothed
WINDOW hours AS (PARTITION BY base_currency ORDER BY hour_start)
