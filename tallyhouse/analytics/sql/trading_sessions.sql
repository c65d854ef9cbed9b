WITH paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS pause
    FROM (SELECT DISTINCT * FROM {{stg_transactions}})
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY created_at)
            AS session_no
    FROM paused
)
SELECT
    user_id,
    session_no,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS transaction_count,
    count(*) FILTER (status = 'completed') AS completed_count,
    count(DISTINCT destination_currency) AS currency_count
FROM numbered
GROUP BY ALL
