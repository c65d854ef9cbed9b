SELECT
    trim(txn_id, ' ') AS txn_id,
    trim(user_id, ' ') AS user_id,
    trim(status, ' ') AS status,
    trim(source_currency, ' ') AS source_currency,
    trim(destination_currency, ' ') AS destination_currency,
    created_at::TIMESTAMP AS created_at,
    source_amount,
    destination_amount,
    TIMESTAMP '2025-05-01 02:00:00' AS loaded_at
FROM raw_transactions
