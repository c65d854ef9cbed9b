SELECT
    currency,
    if(currency = 'USDT', 'USDTUSDT', listed.symbol) AS symbol,
    currency = 'USDT' OR listed.symbol IS NOT NULL AS supported,
    (SELECT min(created_at)::DATE::TIMESTAMP FROM raw_transactions) AS range_start,
    (SELECT (max(created_at)::DATE + 1)::TIMESTAMP FROM raw_transactions) AS range_end
FROM (SELECT DISTINCT destination_currency AS currency FROM raw_transactions WHERE destination_currency IS NOT NULL)
LEFT JOIN {{usdt_listing_map}} listed ON base_currency = currency
