SELECT 'stg_users' AS table_name, user_id AS key_value, count(*) AS row_count, count(DISTINCT u) AS distinct_rows
FROM {{stg_users}} u
GROUP BY user_id
HAVING count(user_id) > 1
UNION ALL
SELECT 'stg_transactions', txn_id, count(*), count(DISTINCT t)
FROM {{stg_transactions}} t
GROUP BY txn_id
HAVING count(txn_id) > 1
