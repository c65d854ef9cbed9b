SELECT
    fields[1] AS user_id,
    fields[2]::INTEGER AS kyc_level,
    fields[3]::TIMESTAMPTZ::TIMESTAMP AS created_at,
    fields[4]::TIMESTAMPTZ::TIMESTAMP AS updated_at
FROM {{judged_csv_lines}}
WHERE target_table = 'users' AND verdict = 'accepted'
