WITH spells AS {{kyc_level_spells}}
SELECT
    date_trunc('month', later.valid_from)::DATE AS month_start,
    earlier.kyc_level AS from_level,
    later.kyc_level AS to_level,
    count(*) AS move_count,
    count(DISTINCT later.user_id) AS user_count,
    median((epoch_us(earlier.valid_to) - epoch_us(earlier.valid_from)) / 86400e6) AS median_days
FROM spells earlier
JOIN spells later ON later.user_id = earlier.user_id AND later.spell_no = earlier.spell_no + 1
WHERE earlier.kyc_level IS NOT NULL AND later.kyc_level IS NOT NULL
GROUP BY ALL
