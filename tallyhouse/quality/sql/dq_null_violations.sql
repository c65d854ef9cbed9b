SELECT
    * EXCLUDE (loaded_at),
    concat_ws(
        ',',
        CASE WHEN txn_id IS NULL THEN 'txn_id' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN status IS NULL THEN 'status' END,
        CASE WHEN source_amount IS NULL THEN 'source_amount' END,
        CASE WHEN created_at IS NULL THEN 'created_at' END
    ) AS null_columns
FROM {{stg_transactions}}
WHERE null_columns != ''
