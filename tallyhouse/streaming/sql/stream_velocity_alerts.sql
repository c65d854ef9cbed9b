WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(unnest([0, 5])) AS period_start
    FROM {{stg_transactions}}
    WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    user_id,
    period_start,
    period_start + INTERVAL 10 MINUTE AS period_end,
    count(DISTINCT txn_id) AS transaction_count,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM placed
GROUP BY ALL
HAVING transaction_count >= 5
