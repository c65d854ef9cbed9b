WITH totals AS (
    SELECT
        transaction_date,
        source_currency,
        destination_currency,
        count(*) AS all_rows,
        count(*) FILTER (status = 'completed') AS completed_rows,
        sum(usd_value_estimated) FILTER (status = 'completed') AS total,
        count(usd_value_estimated) FILTER (status = 'completed') AS n
    FROM {{fct_transactions}}
    GROUP BY ALL
)
SELECT
    transaction_date,
    source_currency,
    destination_currency,
    all_rows AS transaction_count,
    completed_rows AS completed_transactions,
    if(all_rows > completed_rows, ifnull(total, 0), total) AS total_usd_volume,
    mean AS avg_usd_per_transaction
FROM {{with_exact_mean}}
