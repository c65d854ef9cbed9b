SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    source_currency,
    destination_currency,
    count(*) AS row_count,
    count(*) FILTER (usd_calculation_method = 'calculated_via_rate') AS via_rate_rows,
    count(*) FILTER (usd_calculation_method = 'direct_usdt') AS direct_usdt_rows,
    count(*) FILTER (usd_calculation_method = 'unknown') AS unknown_rows,
    count(usd_value_estimated) / count(*) AS valued_share
FROM {{int_transactions_with_usd}}
GROUP BY ALL
