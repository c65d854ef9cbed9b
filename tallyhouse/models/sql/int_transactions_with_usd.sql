-- An amount times a rate has up to 76 digits, so it is multiplied out in halves of 19 digits.
WITH quotes AS {{int_usdt_rates}},
matched AS (
    SELECT
        t.*,
        if(s.base_currency IS NULL, t.destination_amount, t.source_amount) AS amount,
        ifnull(s.effective_usdt_rate, d.effective_usdt_rate) AS rate
    FROM {{stg_transactions}} t
    LEFT JOIN quotes s ON s.base_currency = t.source_currency AND s.hour_start = date_trunc('hour', t.created_at)
    LEFT JOIN quotes d ON d.base_currency = t.destination_currency AND d.hour_start = date_trunc('hour', t.created_at)
),
digits AS (
    SELECT
        *,
        lpad(replace(abs(amount)::VARCHAR, '.', ''), 38, '0') AS a,
        lpad(replace(abs(rate)::VARCHAR, '.', ''), 38, '0') AS r
    FROM matched
),
parts AS (
    SELECT
        *,
        a[:19]::HUGEINT * r[:19]::HUGEINT AS high,
        a[:19]::HUGEINT * r[20:]::HUGEINT + a[20:]::HUGEINT * r[:19]::HUGEINT AS middle,
        a[20:]::HUGEINT * r[20:]::HUGEINT AS low
    FROM digits
),
valued AS (
    SELECT
        *,
        TRY(high * 10000000 + (middle + low // 10000000000000000000 + 500000000000) // 1000000000000) AS millionths,
        TRY_CAST(sign(amount) * sign(rate) * millionths AS DECIMAL(38, 0)) * 0.000001 AS by_rate,
        CASE 'USDT'
            WHEN source_currency THEN round(source_amount, 6)
            WHEN destination_currency THEN round(destination_amount, 6)
        END AS face_value
    FROM parts
)
SELECT
    txn_id, user_id, status, source_currency, destination_currency, created_at, source_amount, destination_amount,
    ifnull(by_rate, face_value)::DECIMAL(38, 6) AS usd_value_estimated,
    if(by_rate IS NULL, if(face_value IS NULL, 'unknown', 'direct_usdt'), 'calculated_via_rate')
        AS usd_calculation_method
FROM valued
