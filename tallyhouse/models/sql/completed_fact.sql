SELECT *, transaction_month_start::DATE AS month_start
FROM {{fct_transactions}}
WHERE status = 'completed'
