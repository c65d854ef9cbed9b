WITH snapshots AS {{stored_snapshots}},
runs AS (SELECT date_trunc('month', loaded_at)::TIMESTAMP + INTERVAL 1 MONTH AS month_end FROM snapshots),
month_ends AS (SELECT unnest(generate_series(min(month_end), max(month_end), INTERVAL 1 MONTH)) AS as_of FROM runs),
in_force AS (
    SELECT as_of, kyc_level
    FROM month_ends
    JOIN snapshots ON snapshot_valid_from < as_of AND (snapshot_valid_to IS NULL OR snapshot_valid_to >= as_of)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_of, user_id ORDER BY snapshot_valid_from DESC, loaded_at DESC, kyc_level DESC
    ) = 1
)
SELECT as_of, kyc_level, count(*) AS user_count FROM in_force GROUP BY ALL
