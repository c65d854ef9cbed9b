WITH RECURSIVE kept AS (
    SELECT * FROM {{completed_trades}}
    WHERE txn_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY txn_id) = 1
),
parents AS MATERIALIZED (
    SELECT child.txn_id, child.user_id, parent.txn_id AS parent_txn_id
    FROM kept child
    LEFT JOIN kept parent
        ON parent.user_id = child.user_id
        AND parent.destination_currency = child.source_currency
        AND parent.destination_amount = child.source_amount
        AND parent.created_at < child.created_at
        AND parent.created_at >= child.created_at - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY child.txn_id ORDER BY parent.created_at DESC, parent.txn_id) = 1
),
chains AS (
    SELECT *, txn_id AS root_txn_id, 0 AS depth FROM parents WHERE parent_txn_id IS NULL
    UNION ALL
    SELECT p.*, c.root_txn_id, c.depth + 1 FROM parents p JOIN chains c ON c.txn_id = p.parent_txn_id
)
SELECT *, count(*) OVER (PARTITION BY root_txn_id) AS chain_size FROM chains
