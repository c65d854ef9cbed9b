SELECT
    currency,
    p.symbol,
    CASE WHEN p.symbol IS NULL THEN 'unsupported' WHEN count(open_time) = 0 THEN 'failed' ELSE 'succeeded' END
        AS outcome,
    count(open_time) AS candle_count,
    min(open_time) AS first_open_time,
    max(open_time) AS last_open_time,
    ifnull(date_diff('hour', range_start, range_end) - count(*) FILTER (open_time = date_trunc('hour', open_time)), 0)
        AS missing_hours
FROM {{rate_fetch_plan}} p
LEFT JOIN {{rates_acquisition}} ON base_currency = currency
GROUP BY currency, p.symbol, range_start, range_end
