SELECT * FROM (VALUES
    ('stg_appearances', ['raw_appearances', 'raw_clubs', 'raw_players']),
    ('stg_games', ['raw_games', 'raw_clubs']),
    ('stg_players', ['raw_players']),
    ('stg_transfers', ['raw_transfers']),
    ('stg_player_valuations', ['raw_player_valuations']),
    ('stg_clubs', ['raw_clubs']),
    ('stg_competitions', ['raw_competitions']),
    ('int_players', ['stg_players']),
    ('int_clubs', ['stg_clubs']),
    ('int_competitions', ['stg_competitions']),
    ('int_player_appearances',
     ['stg_appearances', 'stg_players', 'stg_clubs', 'stg_competitions', 'stg_games']),
    ('int_player_transfers', ['stg_transfers', 'stg_players', 'stg_clubs']),
    ('dim_players', ['int_players']),
    ('dim_clubs', ['int_clubs']),
    ('dim_competitions', ['int_competitions']),
    ('dim_transfer_date', []),
    ('fct_player_performance', ['int_player_appearances']),
    ('fct_player_transfers', ['int_player_transfers'])
) models(model, parents)
