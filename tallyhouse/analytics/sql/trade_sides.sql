WITH trades AS {{completed_trades}}
SELECT * FROM (
    SELECT user_id, created_at, destination_currency AS currency, destination_amount AS bought, 0 AS sold FROM trades
    UNION ALL
    SELECT user_id, created_at, source_currency, 0, source_amount FROM trades
)
WHERE currency IS NOT NULL AND bought IS NOT NULL AND sold IS NOT NULL
