SELECT
    fields[1] AS txn_id,
    fields[2] AS user_id,
    fields[3] AS status,
    fields[4] AS source_currency,
    fields[5] AS destination_currency,
    fields[6]::TIMESTAMPTZ::TIMESTAMP AS created_at,
    fields[7]::DECIMAL(38, 10) AS source_amount,
    fields[8]::DECIMAL(38, 10) AS destination_amount
FROM {{judged_csv_lines}}
WHERE target_table = 'transactions' AND verdict = 'accepted'
