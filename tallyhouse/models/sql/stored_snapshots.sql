SELECT user_id, kyc_level, COLUMNS('^(.*_at|snapshot_valid_.*)$')::TIMESTAMP AS '\1'
FROM user_snapshots
