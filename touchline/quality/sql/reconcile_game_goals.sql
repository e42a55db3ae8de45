WITH games AS (FROM raw_games WHERE home_club_id != away_club_id),
     sides(game_id, side, club_id, score) AS (
         SELECT game_id, 'home', home_club_id, home_club_goals FROM games
         UNION ALL SELECT game_id, 'away', away_club_id, away_club_goals FROM games
     )
SELECT sides.*, ifnull(sum(goals), 0)::BIGINT AS player_goals, count(player_id) AS appearances,
       score - player_goals AS difference
FROM sides
LEFT JOIN {{current_appearances}} a ON a.game_id = sides.game_id AND player_club_id = club_id
GROUP BY 1, 2, 3, 4
HAVING difference != 0
