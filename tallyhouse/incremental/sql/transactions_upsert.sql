WITH latest AS (
    SELECT * EXCLUDE (change_id, arrived_at), change_id AS last_change_id
    FROM {{clean_changes}}
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC, change_id DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT t.* EXCLUDE (loaded_at), NULL FROM {{stg_transactions}} t ANTI JOIN latest USING (txn_id)
