SELECT player_id, appearance_id, game_id, a.season, home_away, player_win_loss,
       g.loaded_timestamp::DATE - appearance_loaded_timestamp::DATE AS days_late
FROM {{int_player_appearances}} a
JOIN raw_games g USING (game_id)
WHERE g.loaded_timestamp > appearance_loaded_timestamp
