SELECT table_name, column_name, ordinal_position::BIGINT AS column_position,
       replace(lower(data_type), 'varchar', 'string') AS data_type
FROM information_schema.columns
WHERE table_name IN ('raw_appearances', 'raw_games', 'raw_players', 'raw_transfers',
                     'raw_player_valuations', 'raw_clubs', 'raw_competitions')
