WITH needed AS (
    SELECT *, unnest(range(range_start, range_end, INTERVAL 1 HOUR)) AS open_time
    FROM {{rate_fetch_plan}}
    WHERE supported AND currency != 'USDT'
)
SELECT
    currency,
    symbol,
    min(open_time) AS request_start,
    max(open_time) + INTERVAL 1 HOUR AS request_end,
    count(*) AS missing_hours
FROM needed
ANTI JOIN (
    SELECT * FROM {{candle_page_parse}} WHERE fetched_at >= open_time + INTERVAL 1 HOUR
) USING (symbol, open_time)
ANTI JOIN {{hourly_prices}} ON base_currency = currency AND hour_start = open_time
GROUP BY currency, symbol, date_diff('hour', range_start, open_time) // 720
