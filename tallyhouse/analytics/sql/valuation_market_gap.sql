WITH fact AS {{completed_fact}},
at_market AS (WITH raw_transactions AS (SELECT * FROM fact) SELECT * FROM {{usd_valuation_direct_price}})
SELECT
    month_start,
    source_currency,
    count(*) AS compared_transactions,
    count(*) FILTER (abs(usd_value_estimated - usd_value) * 100 > abs(usd_value)) AS misvalued_transactions,
    sum(usd_value_estimated) AS reported_usd,
    sum(usd_value) AS market_usd,
    sum(usd_value_estimated - usd_value) AS gap_usd
FROM fact
JOIN at_market ON at_market.txn_id IS NOT DISTINCT FROM fact.txn_id
WHERE usd_value_estimated IS NOT NULL AND usd_value IS NOT NULL
GROUP BY ALL
