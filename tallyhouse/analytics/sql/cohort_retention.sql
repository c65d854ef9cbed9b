WITH members AS (
    SELECT
        user_id,
        date_trunc('month', min(created_at))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{stg_users}}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) / cohort_size AS retention
FROM members
JOIN {{completed_trades}} USING (user_id)
WHERE created_at >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
