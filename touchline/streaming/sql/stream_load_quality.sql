SELECT a.source_file, count(*) AS row_count,
       count(*) - count(appearance_id || a.game_id || a.player_id) AS null_keys,
       count(a.player_id) - count(p.player_id) AS unknown_players,
       count(player_club_id) - count(c.club_id) AS unknown_clubs,
       count(a.game_id) - count(g.game_id) AS unknown_games,
       count(*) FILTER (least(goals, assists) < 0) AS negative_measures,
       max(a.loaded_timestamp) AS last_loaded
FROM raw_appearances a
LEFT JOIN raw_players p ON p.player_id = a.player_id
LEFT JOIN raw_clubs c ON c.club_id = player_club_id
LEFT JOIN raw_games g ON g.game_id = a.game_id
GROUP BY ALL
