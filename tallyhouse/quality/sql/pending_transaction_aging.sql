WITH known AS (SELECT * FROM transaction_changes WHERE arrived_at <= TIMESTAMP '2025-05-01 02:00:00'),
latest AS (WITH transaction_changes AS (SELECT * FROM known) SELECT * FROM {{transactions_upsert}}),
waiting AS (
    SELECT *, (epoch_us(TIMESTAMP '2025-05-01 02:00:00') - epoch_us(created_at)) // 3600000000 AS hours
    FROM latest p
    WHERE status = 'pending'
        AND txn_id IS NOT NULL
        AND created_at <= TIMESTAMP '2025-05-01 02:00:00'
        AND NOT EXISTS (
            SELECT 1 FROM latest o WHERE o.txn_id = p.txn_id AND o.status IN ('completed', 'failed', 'cancelled')
        )
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY created_at, source_currency DESC, source_amount DESC) = 1
)
SELECT
    source_currency,
    list_max([bound FOR bound IN [0, 1, 24, 168, 720] IF bound <= hours]) AS min_age_hours,
    count(*) AS pending_count,
    ifnull(sum(source_amount), 0) AS pending_amount,
    min(created_at) AS oldest_created_at
FROM waiting
GROUP BY ALL
