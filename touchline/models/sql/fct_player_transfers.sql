SELECT player_transfer_sk, player_id, from_club_id, to_club_id,
       strftime(transfer_date, '%Y%m%d')::BIGINT AS transfer_date_key, transfer_date, transfer_fee,
       market_value_in_eur, transfer_season, loaded_timestamp AS transfer_loaded_timestamp
FROM {{stg_transfers}}
