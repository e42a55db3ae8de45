SELECT md5(player_id || '-' || coalesce(date::VARCHAR, '_dbt_utils_surrogate_key_null_'))
           AS player_valuation_sk, * RENAME (date AS valuation_date)
FROM raw_player_valuations
