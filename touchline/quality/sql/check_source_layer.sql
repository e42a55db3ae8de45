WITH tests(table_name, column_names, rule, detail) AS (VALUES
    ('raw_appearances', 'appearance_id', 'key', NULL),
    ('raw_games', 'game_id', 'key', NULL),
    ('raw_players', 'player_id', 'key', NULL),
    ('raw_clubs', 'club_id', 'key', NULL),
    ('raw_competitions', 'competition_id', 'key', NULL),
    ('raw_transfers', 'player_id', 'required', NULL),
    ('raw_player_valuations', 'player_id', 'required', NULL)
), records(table_name, record) AS (
    SELECT 'raw_appearances', to_json(tested)
    FROM (SELECT appearance_id FROM raw_appearances) tested
    UNION ALL
    SELECT 'raw_games', to_json(tested)
    FROM (SELECT game_id FROM raw_games) tested
    UNION ALL
    SELECT 'raw_players', to_json(tested)
    FROM (SELECT player_id FROM raw_players) tested
    UNION ALL
    SELECT 'raw_clubs', to_json(tested)
    FROM (SELECT club_id FROM raw_clubs) tested
    UNION ALL
    SELECT 'raw_competitions', to_json(tested)
    FROM (SELECT competition_id FROM raw_competitions) tested
    UNION ALL
    SELECT 'raw_transfers', to_json(tested)
    FROM (SELECT player_id FROM raw_transfers) tested
    UNION ALL
    SELECT 'raw_player_valuations', to_json(tested)
    FROM (SELECT player_id FROM raw_player_valuations) tested
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value
    FROM records
)
SELECT * FROM {{check_verdicts}}
