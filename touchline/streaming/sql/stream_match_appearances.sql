SELECT appearance_id, player_id, a.game_id, a.loaded_timestamp AS appearance_loaded,
       g.game_id IS NOT NULL AS matched, g.loaded_timestamp AS game_loaded, season,
       home_club_goals, away_club_goals
FROM raw_appearances a
LEFT JOIN raw_games g
    ON g.game_id = a.game_id
   AND g.loaded_timestamp >= a.loaded_timestamp - INTERVAL 90 DAYS
   AND g.loaded_timestamp <= a.loaded_timestamp + INTERVAL 90 DAYS
