WITH changes AS {{clean_changes}},
pending AS (
    SELECT txn_id, min(arrived_at) AS pending_at
    FROM changes
    WHERE status = 'pending' AND txn_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    p.txn_id,
    pending_at,
    ifnull(status, 'unsettled') AS outcome,
    arrived_at AS settled_at,
    (epoch_us(arrived_at) - epoch_us(pending_at)) // 1000000 AS wait_seconds
FROM pending p
LEFT JOIN changes c
    ON c.txn_id = p.txn_id
    AND status IN ('completed', 'failed', 'cancelled')
    AND arrived_at BETWEEN pending_at AND pending_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY p.txn_id ORDER BY arrived_at, change_id) = 1
