WITH history AS {{int_user_kyc_history}},
fact AS {{fct_transactions}}
SELECT
    u.user_id,
    u.kyc_level AS current_kyc_level,
    u.created_at AS user_created_at,
    u.updated_at AS user_last_updated,
    versions.*,
    trades.*,
    if(trades.total_transactions = 0, 'inactive', 'active') AS user_status
FROM {{stg_users}} u,
LATERAL (
    SELECT count(*), min(h.valid_from), max(h.valid_from) FROM history h WHERE h.user_id = u.user_id
) versions (total_kyc_changes, first_kyc_date, last_kyc_change_date),
LATERAL (
    SELECT
        count(*),
        count(*) FILTER (f.status = 'completed'),
        min(f.created_at),
        max(f.created_at),
        ifnull(sum(f.usd_value_estimated) FILTER (f.status = 'completed'), 0)
    FROM fact f
    WHERE f.user_id = u.user_id
) trades (total_transactions, completed_transactions, first_transaction_date, last_transaction_date, total_usd_volume)
