WITH periods AS (SELECT *, unnest(['day', 'month', 'quarter', 'year', 'all']) AS grain FROM {{completed_fact}})
SELECT
    grain,
    date_trunc(nullif(grain, 'all'), created_at)::DATE AS period_start,
    count(*) AS transaction_count,
    ifnull(sum(usd_value_estimated), 0) AS total_usd_volume,
    count(DISTINCT user_id) AS active_users
FROM periods
GROUP BY ALL
