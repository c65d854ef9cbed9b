WITH newest AS (
    SELECT json_extract(payload, '$.symbols[*]') AS entries
    FROM exchange_listings
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.symbols') = 'ARRAY' END
    ORDER BY fetched_at DESC, fetch_id DESC
    LIMIT 1
),
listed AS (SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM newest)
SELECT entry ->> 'baseAsset' AS base_currency, arg_max(entry ->> 'symbol', place) AS symbol
FROM listed
WHERE (entry ->> 'status') = 'TRADING'
    AND (entry ->> 'quoteAsset') = 'USDT'
    AND (entry ->> 'baseAsset') IS NOT NULL
    AND (entry ->> 'symbol') IS NOT NULL
GROUP BY ALL
