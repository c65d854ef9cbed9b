SELECT DISTINCT
    change_id,
    arrived_at::TIMESTAMP AS arrived_at,
    trim(COLUMNS('^(txn_id|user_id|status|.*_currency)$'), ' ') AS '\1',
    created_at::TIMESTAMP AS created_at,
    source_amount,
    destination_amount
FROM transaction_changes
