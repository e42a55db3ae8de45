SELECT md5(concat_ws('-', coalesce(appearance_id, '_dbt_utils_surrogate_key_null_'),
                          coalesce(game_id::VARCHAR, '_dbt_utils_surrogate_key_null_'),
                          player_id)) AS appearance_player_sk,
       appearance_id, game_id, player_id, coalesce(player_club_id, 0) AS player_club_id,
       competition_id, player_name, date AS appearance_date,
       yellow_cards, red_cards, goals, assists, minutes_played, loaded_timestamp, source_file
FROM raw_appearances
WHERE coalesce(player_club_id, 0) IN (SELECT club_id FROM raw_clubs)
  AND player_id IN (SELECT player_id FROM raw_players)
