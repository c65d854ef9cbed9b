SELECT DISTINCT * EXCLUDE (loaded_at), created_at::DATE AS transaction_date
FROM {{stg_transactions}}
WHERE COLUMNS(['txn_id', 'user_id', 'status', 'source_amount', 'created_at']) IS NOT NULL
