WITH tests(table_name, column_names, rule, detail) AS (VALUES
    ('int_players', 'player_sk', 'key', NULL),
    ('int_clubs', 'club_sk club_id', 'key', NULL),
    ('int_competitions', 'competition_sk', 'key', NULL),
    ('int_player_transfers', 'player_transfer_sk', 'key', NULL),
    ('int_player_appearances', 'player_appearance_sk', 'key', NULL),
    ('int_player_appearances', 'home_away', 'list', 'home away'),
    ('int_player_appearances', 'outcome', 'list', 'home away draw'),
    ('int_player_appearances', 'player_win_loss', 'list', 'player_win player_loss draw')
), records(table_name, record) AS (
    SELECT 'int_players', to_json(tested)
    FROM (SELECT player_sk FROM {{stg_players}}) tested
    UNION ALL
    SELECT 'int_clubs', to_json(tested)
    FROM (SELECT club_sk, club_id FROM {{stg_clubs}}) tested
    UNION ALL
    SELECT 'int_competitions', to_json(tested)
    FROM (SELECT competition_sk FROM {{stg_competitions}}) tested
    UNION ALL
    SELECT 'int_player_transfers', to_json(tested)
    FROM (SELECT player_transfer_sk FROM {{int_player_transfers}}) tested
    UNION ALL
    SELECT 'int_player_appearances', to_json(tested)
    FROM (SELECT player_appearance_sk, home_away, outcome, player_win_loss FROM
                 {{int_player_appearances}}) tested
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value
    FROM records
)
SELECT * FROM {{check_verdicts}}
