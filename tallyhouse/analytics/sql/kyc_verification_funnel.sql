WITH members AS (
    SELECT
        user_id,
        min(created_at) AS signed_up_at,
        date_trunc('month', signed_up_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{stg_users}}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id
),
reached AS (
    SELECT user_id, goal::INTEGER AS kyc_level, min(valid_from) AS reached_at
    FROM {{int_user_kyc_history}} h
    JOIN generate_series(1, 4) goals (goal) ON h.kyc_level >= goal
    WHERE valid_from < valid_to AND h.kyc_level <= 4
    GROUP BY ALL
)
SELECT
    cohort_month,
    kyc_level,
    cohort_size,
    count(*) AS verified_users,
    count(*) / cohort_size AS verified_share,
    median(greatest(epoch_us(reached_at) - epoch_us(signed_up_at), 0) / 86400e6) AS median_days
FROM members
JOIN reached USING (user_id)
GROUP BY cohort_month, kyc_level, cohort_size
