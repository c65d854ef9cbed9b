SELECT t.* EXCLUDE (loaded_at), EXISTS (SELECT 1 FROM user_snapshots s WHERE s.user_id = t.user_id) AS in_history
FROM {{stg_transactions}} t
ANTI JOIN {{stg_users}} u ON u.user_id = t.user_id
WHERE t.user_id IS NOT NULL
