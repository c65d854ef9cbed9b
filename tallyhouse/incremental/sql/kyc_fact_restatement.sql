WITH fresh AS {{snapshot_users}}
SELECT
    ifnull(later.txn_id, earlier.txn_id) AS txn_id,
    ifnull(later.user_id, earlier.user_id) AS user_id,
    ifnull(later.created_at, earlier.created_at) AS created_at,
    CASE WHEN earlier.user_id IS NULL THEN 'added' WHEN later.user_id IS NULL THEN 'removed' ELSE 'relevelled' END
        AS change_type,
    earlier.historical_kyc_level AS old_kyc_level,
    later.historical_kyc_level AS new_kyc_level
FROM {{fct_transactions}} earlier
FULL JOIN (WITH user_snapshots AS (SELECT * FROM fresh) SELECT * FROM {{fct_transactions}}) later
    ON later.txn_id IS NOT DISTINCT FROM earlier.txn_id
WHERE old_kyc_level IS DISTINCT FROM new_kyc_level
