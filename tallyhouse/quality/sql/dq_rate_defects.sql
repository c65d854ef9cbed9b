WITH judged AS (
    SELECT
        base_currency,
        quote_currency,
        open_time,
        count(*) OVER (PARTITION BY base_currency, quote_currency, open_time) > 1 AS repeated,
        base_currency IS NULL OR quote_currency IS NULL OR open_time IS NULL AS null_key,
        open_time != date_trunc('hour', open_time) AS off_hour,
        close_rate IS NULL AS null_close,
        close_rate <= 0 AS non_positive_close,
        high_rate < low_rate OR high_rate < open_rate OR high_rate < close_rate
            OR low_rate > open_rate OR low_rate > close_rate AS price_order
    FROM {{stg_rates}}
)
SELECT base_currency, quote_currency, open_time, defect, count(*) AS row_count
FROM judged UNPIVOT (applies FOR defect IN (repeated, null_key, off_hour, null_close, non_positive_close, price_order))
WHERE applies
GROUP BY ALL
