WITH numbered AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY user_id ORDER BY updated_at NULLS FIRST, loaded_at, kyc_level NULLS FIRST
        )::INTEGER AS kyc_version
    FROM {{stored_snapshots}}
    WHERE (snapshot_valid_to <= TIMESTAMP '1900-01-01') IS NOT TRUE
)
SELECT
    this.user_id,
    this.kyc_level,
    this.updated_at AS valid_from,
    ifnull(later.updated_at, TIMESTAMP '9999-12-31') AS valid_to,
    valid_to = TIMESTAMP '9999-12-31' AS is_current,
    this.kyc_version
FROM numbered this
LEFT JOIN numbered later ON later.user_id IS NOT DISTINCT FROM this.user_id AND later.kyc_version = this.kyc_version + 1
