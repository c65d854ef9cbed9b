WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS items FROM candle_pages
),
elements AS (
    SELECT page_id, generate_subscripts(items, 1)::INTEGER AS candle_no, symbol, fetched_at, unnest(items) AS item
    FROM documents
    WHERE list_bool_and([json_type(it) = 'ARRAY' FOR it IN items])
),
candle_texts AS (
    SELECT page_id, candle_no, symbol, fetched_at::TIMESTAMP AS fetched_at, item ->> '$[*]' AS candle
    FROM elements
    WHERE json_array_length(item) = 12 AND regexp_full_match(item ->> 0, '[+-]?\d+')
)
SELECT * FROM {{typed_candles}}
