WITH prices AS {{hourly_prices}}
SELECT
    this.base_currency,
    this.hour_start + INTERVAL 1 HOUR AS gap_start,
    later.hour_start AS gap_end,
    date_diff('hour', gap_start, gap_end) AS missing_hours
FROM prices this
ASOF JOIN prices later ON later.base_currency = this.base_currency AND this.hour_start < later.hour_start
WHERE missing_hours > 0
