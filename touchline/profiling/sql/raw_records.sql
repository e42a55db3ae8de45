-- Every raw row as the lists of its column names and of its values as text.
SELECT table_name, json_keys(record) AS names, record ->> '$.*' AS texts
FROM (
    SELECT 'raw_appearances', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_appearances) t
    UNION ALL SELECT 'raw_games', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_games) t
    UNION ALL SELECT 'raw_players', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_players) t
    UNION ALL SELECT 'raw_transfers', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_transfers) t
    UNION ALL SELECT 'raw_player_valuations', to_json(t)
              FROM (SELECT COLUMNS(*)::TEXT FROM raw_player_valuations) t
    UNION ALL SELECT 'raw_clubs', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_clubs) t
    UNION ALL SELECT 'raw_competitions', to_json(t)
              FROM (SELECT COLUMNS(*)::TEXT FROM raw_competitions) t
) records(table_name, record)
