WITH tests(table_name, column_names, rule, detail) AS (VALUES
    ('stg_appearances', 'appearance_player_sk', 'key', NULL),
    ('stg_appearances', 'game_id', 'required', NULL),
    ('stg_appearances', 'player_id', 'required link', 'stg_players.player_id'),
    ('stg_appearances', 'player_club_id', 'required link', 'stg_clubs.club_id'),
    ('stg_appearances', 'competition_id', 'link', 'stg_competitions.competition_id'),
    ('stg_games', 'game_sk game_id', 'key', NULL),
    ('stg_games', 'competition_id', 'link', 'stg_competitions.competition_id'),
    ('stg_games', 'home_club_id away_club_id', 'link', 'stg_clubs.club_id'),
    ('stg_players', 'player_sk player_id', 'key', NULL),
    ('stg_players', 'current_club_id', 'required link', 'stg_clubs.club_id'),
    ('stg_players', 'position', 'list', 'Attack Defender Goalkeeper Midfield Missing'),
    ('stg_players', 'foot', 'list', 'Unknown both left right'),
    ('stg_clubs', 'club_sk club_id', 'key', NULL),
    ('stg_competitions', 'competition_sk competition_id', 'key', NULL),
    ('stg_transfers', 'player_transfer_sk', 'key', NULL),
    ('stg_transfers', 'player_id', 'required link', 'stg_players.player_id'),
    ('stg_player_valuations', 'player_valuation_sk', 'key', NULL),
    ('stg_player_valuations', 'player_id', 'required link', 'stg_players.player_id'),
    ('stg_player_valuations', 'current_club_id', 'required link', 'stg_clubs.club_id')
), records(table_name, record) AS (
    SELECT 'stg_appearances', to_json(tested)
    FROM (SELECT appearance_player_sk, game_id, player_id, player_club_id, competition_id FROM
                 {{stg_appearances}}) tested
    UNION ALL
    SELECT 'stg_games', to_json(tested)
    FROM (SELECT game_sk, game_id, competition_id, home_club_id, away_club_id FROM
                 {{stg_games}}) tested
    UNION ALL
    SELECT 'stg_players', to_json(tested)
    FROM (SELECT player_sk, player_id, current_club_id, position, foot FROM {{stg_players}}) tested
    UNION ALL
    SELECT 'stg_clubs', to_json(tested)
    FROM (SELECT club_sk, club_id FROM {{stg_clubs}}) tested
    UNION ALL
    SELECT 'stg_competitions', to_json(tested)
    FROM (SELECT competition_sk, competition_id FROM {{stg_competitions}}) tested
    UNION ALL
    SELECT 'stg_transfers', to_json(tested)
    FROM (SELECT player_transfer_sk, player_id FROM {{stg_transfers}}) tested
    UNION ALL
    SELECT 'stg_player_valuations', to_json(tested)
    FROM (SELECT player_valuation_sk, player_id, current_club_id
          FROM {{stg_player_valuations}}) tested
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value
    FROM records
)
SELECT * FROM {{check_verdicts}}
