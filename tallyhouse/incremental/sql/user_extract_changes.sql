WITH exports AS (
    SELECT extract_at, row_number() OVER (ORDER BY extract_at) AS export_no FROM user_extracts GROUP BY extract_at
),
profiles AS (
    SELECT export_no, trim(user_id, ' ') AS id, kyc_level, updated_at
    FROM user_extracts
    JOIN exports USING (extract_at)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_no, id ORDER BY updated_at DESC, kyc_level DESC) = 1
)
SELECT
    exports.extract_at::TIMESTAMP AS extract_at,
    ifnull(later.id, earlier.id) AS user_id,
    CASE
        WHEN earlier.id IS NULL THEN 'added'
        WHEN later.id IS NULL THEN 'removed'
        WHEN later.updated_at > earlier.updated_at THEN 'updated'
        WHEN later.updated_at < earlier.updated_at THEN 'stale'
        WHEN later.kyc_level IS DISTINCT FROM earlier.kyc_level THEN 'silent'
    END AS change_type,
    earlier.kyc_level AS old_kyc_level,
    later.kyc_level AS new_kyc_level
FROM profiles earlier
FULL JOIN profiles later ON later.id = earlier.id AND later.export_no = earlier.export_no + 1
JOIN exports ON exports.export_no = ifnull(later.export_no, earlier.export_no + 1)
WHERE exports.export_no > 1 AND change_type IS NOT NULL
