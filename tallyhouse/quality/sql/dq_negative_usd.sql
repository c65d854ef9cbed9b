SELECT
    txn_id, user_id, status, source_currency, destination_currency, created_at, source_amount, destination_amount,
    usd_value_estimated, usd_calculation_method
FROM {{fct_transactions}}
WHERE usd_value_estimated < 0
