SELECT *, count(log_return) OVER period AS return_count, stddev_samp(log_return) OVER period AS volatility
FROM {{hourly_returns}}
WINDOW period AS (PARTITION BY base_currency ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
