SELECT * FROM {{int_player_appearances}}
