-- The rows and the latest load of each raw table.
SELECT 'raw_appearances' AS table_name, count(*) AS row_count,
       max(loaded_timestamp) AS max_loaded_at
FROM raw_appearances
UNION ALL SELECT 'raw_games', count(*), max(loaded_timestamp) FROM raw_games
UNION ALL SELECT 'raw_players', count(*), max(loaded_timestamp) FROM raw_players
UNION ALL SELECT 'raw_transfers', count(*), max(loaded_timestamp) FROM raw_transfers
UNION ALL SELECT 'raw_player_valuations', count(*), max(loaded_timestamp) FROM raw_player_valuations
UNION ALL SELECT 'raw_clubs', count(*), max(loaded_timestamp) FROM raw_clubs
UNION ALL SELECT 'raw_competitions', count(*), max(loaded_timestamp) FROM raw_competitions
