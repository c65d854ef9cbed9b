WITH counts AS (SELECT created_at::DATE AS day, count(*) AS n FROM {{stg_transactions}} GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts),
days AS (SELECT day, ifnull(n, 0) AS n FROM calendar LEFT JOIN counts USING (day)),
compared AS (
    SELECT
        day AS transaction_date,
        n AS transaction_count,
        (SELECT median(e.n) FROM days e WHERE d.day - e.day IN (7, 14, 21, 28) HAVING count(*) = 4) AS baseline
    FROM days d
)
SELECT
    *,
    CASE
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN transaction_count > 1.5 * baseline THEN 'spike'
        WHEN transaction_count < 0.5 * baseline THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM compared
