-- The key of every row of every model.
SELECT 'stg_appearances' AS model, appearance_player_sk AS key FROM {{stg_appearances}}
UNION ALL SELECT 'stg_games', game_sk FROM {{stg_games}}
UNION ALL SELECT 'stg_player_valuations', player_valuation_sk FROM {{stg_player_valuations}}
UNION ALL SELECT unnest(['stg_players', 'int_players', 'dim_players']),
                 player_sk FROM {{stg_players}}
UNION ALL SELECT unnest(['stg_clubs', 'int_clubs', 'dim_clubs']), club_sk FROM {{stg_clubs}}
UNION ALL SELECT unnest(['stg_competitions', 'int_competitions', 'dim_competitions']),
                 competition_sk FROM {{stg_competitions}}
UNION ALL SELECT unnest(['stg_transfers', 'int_player_transfers', 'fct_player_transfers']),
                 player_transfer_sk FROM {{stg_transfers}}
UNION ALL SELECT 'int_player_appearances', player_appearance_sk FROM {{int_player_appearances}}
UNION ALL SELECT 'fct_player_performance', player_performance_sk FROM {{fct_player_performance}}
UNION ALL SELECT 'dim_transfer_date', date_key::TEXT FROM {{dim_transfer_date}}
