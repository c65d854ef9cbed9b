SELECT * EXCLUDE (loaded_at) FROM {{stg_users}} WHERE kyc_level NOT BETWEEN 0 AND 3
