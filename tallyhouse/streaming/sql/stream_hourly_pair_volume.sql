SELECT
    date_trunc('hour', created_at) AS hour_start,
    source_currency,
    destination_currency,
    count(*) AS transaction_count,
    count(*) FILTER (status = 'completed') AS completed_count,
    ifnull(sum(source_amount) FILTER (status = 'completed'), 0) AS source_total,
    ifnull(sum(destination_amount) FILTER (status = 'completed'), 0) AS destination_total
FROM {{stg_transactions}}
WHERE created_at IS NOT NULL
GROUP BY ALL
