SELECT player_transfer_sk,
       (SELECT name FROM raw_clubs WHERE club_id = from_club_id) AS from_club_name,
       (SELECT name FROM raw_clubs WHERE club_id = to_club_id) AS to_club_name,
       transfer_date, transfer_season, transfer_fee, market_value_in_eur,
       p.* EXCLUDE (player_sk, player_id, current_club_id, loaded_timestamp, source_file),
       t.player_id, from_club_id, to_club_id,
       t.loaded_timestamp AS transfer_loaded_timestamp, t.source_file AS transfer_source_file
FROM {{stg_transfers}} t
LEFT JOIN {{stg_players}} p ON p.player_id = t.player_id
