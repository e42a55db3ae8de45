WITH tests(table_name, column_names, rule, detail) AS (VALUES
    ('dim_players', 'player_sk player_id', 'key', NULL),
    ('dim_players', 'player_name', 'required', NULL),
    ('dim_clubs', 'club_sk club_id', 'key', NULL),
    ('dim_clubs', 'name', 'required', NULL),
    ('dim_competitions', 'competition_sk competition_id', 'key', NULL),
    ('dim_transfer_date', 'date_key date_day', 'key', NULL),
    ('fct_player_performance', 'player_performance_sk', 'key', NULL),
    ('fct_player_performance', 'player_id', 'required link', 'dim_players.player_id'),
    ('fct_player_performance', 'club_id', 'required link', 'dim_clubs.club_id'),
    ('fct_player_performance', 'season competition_name', 'required', NULL),
    ('fct_player_performance', 'first_appearance_loaded_timestamp', 'required', NULL),
    ('fct_player_transfers', 'player_transfer_sk', 'key', NULL),
    ('fct_player_transfers', 'player_id', 'required link', 'dim_players.player_id'),
    ('fct_player_transfers', 'transfer_date_key', 'required link', 'dim_transfer_date.date_key'),
    ('fct_player_transfers', 'transfer_date', 'required', NULL)
), records(table_name, record) AS (
    SELECT 'dim_players', to_json(tested)
    FROM (SELECT player_sk, player_id, player_name FROM {{dim_players}}) tested
    UNION ALL
    SELECT 'dim_clubs', to_json(tested)
    FROM (SELECT club_sk, club_id, name FROM {{dim_clubs}}) tested
    UNION ALL
    SELECT 'dim_competitions', to_json(tested)
    FROM (SELECT competition_sk, competition_id FROM {{dim_competitions}}) tested
    UNION ALL
    SELECT 'dim_transfer_date', to_json(tested)
    FROM (SELECT date_key, date_day FROM {{dim_transfer_date}}) tested
    UNION ALL
    SELECT 'fct_player_performance', to_json(tested)
    FROM (SELECT player_performance_sk, player_id, club_id, season, competition_name,
                 first_appearance_loaded_timestamp FROM {{fct_player_performance}}) tested
    UNION ALL
    SELECT 'fct_player_transfers', to_json(tested)
    FROM (SELECT player_transfer_sk, player_id, transfer_date_key, transfer_date FROM
                 {{fct_player_transfers}}) tested
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value
    FROM records
)
SELECT * FROM {{check_verdicts}}
UNION ALL
SELECT 'fct_player_performance', '*', 'non_negative', count(*), if(count(*) = 0, 'pass', 'fail')
FROM {{fct_player_performance}}
WHERE least(total_appearances, total_goals, total_assists) < 0
