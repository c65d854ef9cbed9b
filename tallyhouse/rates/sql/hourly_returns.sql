WITH prices AS {{hourly_prices}}
SELECT this.base_currency, this.hour_start, ln(this.close_rate::DOUBLE / earlier.close_rate::DOUBLE) AS log_return
FROM prices this
LEFT JOIN prices earlier
    ON earlier.base_currency = this.base_currency AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
