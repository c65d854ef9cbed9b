WITH history AS {{int_user_kyc_history}}
SELECT
    t.txn_id,
    t.user_id,
    t.status,
    t.created_at,
    CASE
        WHEN t.user_id IS NULL THEN 'null_user'
        WHEN t.created_at IS NULL THEN 'null_time'
        WHEN NOT EXISTS (SELECT 1 FROM history known WHERE known.user_id = t.user_id) THEN 'no_history'
        WHEN h.user_id IS NULL THEN 'no_version'
        ELSE 'null_level'
    END AS reason
FROM {{stg_transactions}} t
LEFT JOIN history h ON h.user_id = t.user_id AND h.valid_from <= t.created_at AND t.created_at < h.valid_to
WHERE h.kyc_level IS NULL
