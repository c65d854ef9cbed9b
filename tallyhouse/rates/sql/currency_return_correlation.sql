WITH moves AS (SELECT * FROM {{hourly_returns}} WHERE log_return IS NOT NULL)
SELECT
    a.base_currency AS currency_a,
    b.base_currency AS currency_b,
    count(*) AS common_hours,
    CASE
        WHEN least(max(a.log_return) - min(a.log_return), max(b.log_return) - min(b.log_return)) > 1e-15
            THEN corr(a.log_return, b.log_return)
    END AS correlation
FROM moves a
JOIN moves b ON a.hour_start = b.hour_start AND a.base_currency < b.base_currency
GROUP BY ALL
HAVING count(*) >= 24
