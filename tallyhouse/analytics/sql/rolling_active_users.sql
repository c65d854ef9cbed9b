WITH active AS (
    SELECT DISTINCT user_id, created_at::DATE AS day, min(created_at::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM {{completed_trades}}
    WHERE user_id IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM active)
SELECT
    activity_date,
    count(DISTINCT user_id) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users
FROM calendar
LEFT JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL
