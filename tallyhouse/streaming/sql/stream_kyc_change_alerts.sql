WITH versions AS (
    SELECT trim(user_id, ' ') AS id, updated_at, extract_at, kyc_level
    FROM user_extracts
    WHERE user_id IS NOT NULL AND kyc_level IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY extract_at, kyc_level DESC) = 1
)
SELECT
    id AS user_id,
    updated_at::TIMESTAMP AS updated_at,
    extract_at::TIMESTAMP AS seen_at,
    lag(kyc_level) OVER (PARTITION BY id ORDER BY updated_at) AS previous_level,
    kyc_level,
    if(kyc_level > previous_level, 'upgrade', 'downgrade') AS direction
FROM versions
QUALIFY kyc_level != previous_level
