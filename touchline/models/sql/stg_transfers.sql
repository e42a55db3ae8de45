SELECT md5(concat_ws('-', player_id,
                          coalesce(transfer_date::VARCHAR, '_dbt_utils_surrogate_key_null_'),
                          coalesce(to_club_id::VARCHAR, '_dbt_utils_surrogate_key_null_')))
           AS player_transfer_sk, *
FROM raw_transfers
