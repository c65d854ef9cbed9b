SELECT
    * EXCLUDE (change_id, arrived_at),
    change_id AS last_change_id,
    min(arrived_at) OVER (PARTITION BY txn_id) AS first_arrived_at,
    arrived_at AS last_arrived_at,
    count(*) OVER (PARTITION BY txn_id) AS change_count
FROM {{clean_changes}}
WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC, change_id DESC) = 1
