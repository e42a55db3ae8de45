WITH links AS (
    SELECT 'raw_appearances' AS table_name, loaded_timestamp,
           to_json(struct_pack(player_id, game_id, competition_id, player_club_id)) AS record
    FROM raw_appearances
    UNION ALL SELECT 'raw_games', loaded_timestamp,
           to_json(struct_pack(competition_id, home_club_id, away_club_id)) FROM raw_games
    UNION ALL SELECT 'raw_transfers', loaded_timestamp,
           to_json(struct_pack(player_id, from_club_id, to_club_id)) FROM raw_transfers
    UNION ALL SELECT 'raw_players', loaded_timestamp,
           to_json(struct_pack(current_club_id)) FROM raw_players
    UNION ALL SELECT 'raw_player_valuations', loaded_timestamp,
           to_json(struct_pack(player_id, current_club_id)) FROM raw_player_valuations
), cells AS (
    SELECT *, 'raw_' || string_split(column_name, '_')[-2] || 's' AS parent_table
    FROM (SELECT table_name, loaded_timestamp, unnest(json_keys(record)) AS column_name,
                 unnest(record ->> '$.*') AS missing_value FROM links)
), parents(parent_table, missing_value) AS (
    SELECT 'raw_competitions', competition_id FROM raw_competitions
    UNION ALL SELECT 'raw_players', player_id::TEXT FROM raw_players
    UNION ALL SELECT 'raw_games', game_id::TEXT FROM raw_games
    UNION ALL SELECT 'raw_clubs', club_id::TEXT FROM raw_clubs
)
SELECT table_name, column_name, missing_value, parent_table, count(*) AS row_count,
       min(loaded_timestamp) AS first_loaded
FROM cells ANTI JOIN parents USING (parent_table, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
