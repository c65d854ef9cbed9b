WITH marked AS (
    SELECT
        *,
        user_id IS NULL OR snapshot_valid_from IS NULL OR (snapshot_valid_from > snapshot_valid_to) IS TRUE AS invalid
    FROM {{stored_snapshots}}
),
ranked AS (
    SELECT
        *,
        NOT invalid AND 1 = row_number() OVER (
            PARTITION BY invalid, user_id, snapshot_valid_from
            ORDER BY loaded_at DESC, kyc_level DESC NULLS LAST, updated_at DESC NULLS LAST,
                created_at DESC NULLS LAST, snapshot_valid_to DESC NULLS FIRST
        ) AS survives
    FROM marked
),
repaired AS (
    SELECT
        *,
        if(survives, least(snapshot_valid_to, lead(snapshot_valid_from) OVER in_time), NULL) AS repaired_valid_to
    FROM ranked
    WINDOW in_time AS (PARTITION BY survives, user_id ORDER BY snapshot_valid_from)
)
SELECT
    * EXCLUDE (invalid, survives),
    CASE
        WHEN invalid THEN 'invalid'
        WHEN NOT survives THEN 'superseded'
        WHEN repaired_valid_to IS DISTINCT FROM snapshot_valid_to THEN 'shortened'
        ELSE 'kept'
    END AS verdict
FROM repaired
