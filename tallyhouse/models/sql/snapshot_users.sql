WITH profiles AS (
    SELECT * FROM {{stg_users}}
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, kyc_level DESC NULLS LAST, created_at DESC NULLS LAST
    ) = 1
),
reviewed AS (
    SELECT s.* REPLACE (
        CASE
            WHEN s.snapshot_valid_to IS NOT NULL THEN s.snapshot_valid_to
            WHEN p.user_id IS NULL THEN TIMESTAMP '2025-05-01 02:00:00'
            WHEN p.updated_at > s.snapshot_valid_from THEN p.updated_at
        END AS snapshot_valid_to
    )
    FROM {{stored_snapshots}} s
    LEFT JOIN profiles p ON p.user_id = s.user_id
)
SELECT * FROM reviewed
UNION ALL
SELECT p.*, p.updated_at, NULL
FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM reviewed r WHERE r.user_id = p.user_id AND r.snapshot_valid_to IS NULL)
