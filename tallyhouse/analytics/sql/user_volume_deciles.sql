WITH volumes AS (SELECT user_id, ifnull(sum(usd_value_estimated), 0) AS volume FROM {{completed_fact}} GROUP BY ALL),
placed AS (
    SELECT volume, 10 * (row_number() OVER (ORDER BY volume DESC, user_id) - 1) // count(*) OVER () + 1 AS decile
    FROM volumes
)
SELECT
    decile::INTEGER AS decile,
    count(*) AS user_count,
    sum(volume) AS total_usd_volume,
    min(volume) AS min_usd_volume,
    max(volume) AS max_usd_volume,
    sum(volume)::DOUBLE / nullif((SELECT sum(volume) FROM volumes), 0)::DOUBLE AS volume_share
FROM placed
GROUP BY decile
