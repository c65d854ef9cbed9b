WITH changes AS (
    SELECT user_id, currency, date_trunc('month', created_at)::DATE AS month_start, sum(bought - sold) AS net
    FROM {{trade_sides}}
    WHERE user_id IS NOT NULL
    GROUP BY ALL
),
holdings AS (SELECT user_id, currency, min(month_start)::TIMESTAMP AS first_month FROM changes GROUP BY ALL),
horizon AS (SELECT max(created_at) FROM {{completed_trades}} WHERE user_id IS NOT NULL),
grid AS (
    SELECT
        user_id,
        currency,
        unnest(generate_series(first_month, (SELECT * FROM horizon), INTERVAL 1 MONTH))::DATE AS month_start
    FROM holdings
)
SELECT
    user_id,
    currency,
    month_start,
    ifnull(net, 0) AS net_change,
    sum(net) OVER (PARTITION BY user_id, currency ORDER BY month_start) AS net_position
FROM grid
LEFT JOIN changes USING (user_id, currency, month_start)
