WITH sorted AS (
    SELECT month_start, historical_kyc_level, count(*) AS n, list_sort(list(usd_value_estimated)) AS sizes
    FROM {{completed_fact}}
    WHERE usd_value_estimated IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start,
    historical_kyc_level,
    n AS value_count,
    sizes[(50 * n + 99) // 100] AS p50_usd,
    sizes[(90 * n + 99) // 100] AS p90_usd,
    sizes[(99 * n + 99) // 100] AS p99_usd,
    sizes[n] AS max_usd
FROM sorted
