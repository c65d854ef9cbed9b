WITH totals AS (
    SELECT
        month_start,
        count(*) AS all_rows,
        count(DISTINCT user_id) AS users,
        sum(usd_value_estimated) AS total,
        count(usd_value_estimated) AS n
    FROM {{completed_fact}}
    GROUP BY ALL
)
SELECT
    month_start::TIMESTAMP AS month,
    year(month_start)::INTEGER AS year,
    month(month_start)::INTEGER AS month_number,
    quarter(month_start)::INTEGER AS quarter,
    total AS total_usd_volume,
    all_rows AS total_transactions,
    users AS active_users,
    mean AS avg_transaction_size
FROM {{with_exact_mean}}
