SELECT
    s.user_id,
    valid_from AS upgraded_at,
    previous_level AS from_level,
    kyc_level AS to_level,
    count(*) FILTER (created_at < valid_from) AS count_before,
    count(*) FILTER (created_at >= valid_from) AS count_after,
    ifnull(sum(usd_value_estimated) FILTER (created_at < valid_from), 0) AS usd_before,
    ifnull(sum(usd_value_estimated) FILTER (created_at >= valid_from), 0) AS usd_after
FROM {{kyc_level_spells}} s
LEFT JOIN {{completed_fact}} f
    ON f.user_id = s.user_id
    AND created_at >= valid_from - INTERVAL 720 HOUR
    AND created_at < valid_from + INTERVAL 720 HOUR
WHERE kyc_level > previous_level
GROUP BY ALL
