SELECT
    trim(user_id, ' ') AS user_id,
    kyc_level,
    created_at::TIMESTAMP AS created_at,
    updated_at::TIMESTAMP AS updated_at,
    TIMESTAMP '2025-05-01 02:00:00' AS loaded_at
FROM raw_users
