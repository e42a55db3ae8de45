SELECT * FROM {{stg_players}}
