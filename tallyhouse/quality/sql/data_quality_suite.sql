WITH users AS {{stg_users}},
transactions AS {{stg_transactions}},
rates AS {{stg_rates}},
fact AS {{fct_transactions}},
results (check_name, table_name, column_name, failures) AS (
    SELECT 'unique', 'stg_users', 'user_id', count(user_id)
        FROM (SELECT user_id FROM users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'unique', 'stg_transactions', 'txn_id', count(txn_id)
        FROM (SELECT txn_id FROM transactions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'not_null', 'stg_users', *
        FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (loaded_at))) FROM users) UNPIVOT (n FOR name IN (*))
    UNION ALL SELECT 'not_null', 'stg_transactions', *
        FROM (
            SELECT count(*) - count(COLUMNS(['txn_id', 'user_id', 'status', 'source_amount', 'created_at']))
            FROM transactions
        ) UNPIVOT (n FOR name IN (*))
    UNION ALL SELECT 'not_null', 'stg_rates', *
        FROM (
            SELECT count(*) - count(COLUMNS(['open_time', 'symbol', 'base_currency', 'quote_currency', 'close_rate']))
            FROM rates
        ) UNPIVOT (n FOR name IN (*))
    UNION ALL SELECT 'relationships', 'stg_transactions', 'user_id', count(user_id)
        FROM transactions ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'non_negative', 'fct_transactions', 'usd_value_estimated', count(*)
        FROM fact WHERE usd_value_estimated < 0
    UNION ALL SELECT 'kyc_present', 'fct_transactions', 'historical_kyc_level', count(*) - count(historical_kyc_level)
        FROM fact WHERE created_at > TIMESTAMP '2024-01-01'
)
SELECT *, failures = 0 AS passed FROM results
