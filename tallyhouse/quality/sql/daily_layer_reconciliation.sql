WITH staged AS (SELECT created_at::DATE AS day, count(*) AS n FROM {{stg_transactions}} GROUP BY ALL),
priced AS (
    SELECT created_at::DATE AS day, count(*) AS n, sum(usd_value_estimated) AS usd
    FROM {{int_transactions_with_usd}}
    GROUP BY ALL
),
fact AS (
    SELECT created_at::DATE AS day, count(*) AS n, sum(usd_value_estimated) AS usd
    FROM {{fct_transactions}}
    GROUP BY ALL
)
SELECT
    staged.day AS transaction_date,
    staged.n AS staged_rows,
    priced.n AS valued_rows,
    ifnull(fact.n, 0) AS fact_rows,
    valued_rows - staged_rows AS rate_fan_out,
    valued_rows - fact_rows AS dropped_rows,
    ifnull(priced.usd, 0) AS valued_usd,
    ifnull(fact.usd, 0) AS fact_usd
FROM staged
JOIN priced ON priced.day IS NOT DISTINCT FROM staged.day
LEFT JOIN fact ON fact.day = staged.day
