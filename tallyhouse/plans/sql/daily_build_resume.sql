WITH fresh AS {{snapshot_users}}
SELECT * FROM (WITH user_snapshots AS (SELECT * FROM fresh) SELECT * FROM {{dim_users}})
