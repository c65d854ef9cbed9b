SELECT DISTINCT * EXCLUDE (loaded_at)
FROM {{stg_transactions}}
WHERE status = 'completed' AND created_at IS NOT NULL
