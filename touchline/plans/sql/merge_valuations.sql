SELECT DISTINCT ON (player_id, date)
       player_id, date, current_club_id, market_value_in_eur, loaded_timestamp, source_file
FROM raw_player_valuations
ORDER BY loaded_timestamp DESC, market_value_in_eur DESC NULLS LAST,
         current_club_id DESC NULLS LAST, source_file DESC
