WITH versions AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY valid_from)
            - row_number() OVER (PARTITION BY user_id, kyc_level ORDER BY valid_from) AS run
    FROM {{int_user_kyc_history}}
    WHERE user_id IS NOT NULL AND valid_from < valid_to
),
runs AS (
    SELECT user_id, kyc_level, min(valid_from) AS valid_from, max(valid_to) AS valid_to, count(*) AS version_count
    FROM versions
    GROUP BY user_id, kyc_level, run
)
SELECT
    user_id,
    (row_number() OVER stays)::INTEGER AS spell_no,
    kyc_level,
    lag(kyc_level) OVER stays AS previous_level,
    valid_from,
    valid_to,
    version_count
FROM runs
WINDOW stays AS (PARTITION BY user_id ORDER BY valid_from)
