WITH merged AS {{transactions_upsert}}
SELECT * FROM (WITH raw_transactions AS (SELECT * FROM merged) SELECT * FROM {{agg_daily_transactions}})
