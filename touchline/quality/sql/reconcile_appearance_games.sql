WITH joined AS (SELECT a, g, player_id, appearance_id, game_id
                FROM {{current_appearances}} a JOIN raw_games g USING (game_id))
SELECT player_id, appearance_id, game_id, 'competition_id' AS column_name,
       a.competition_id AS appearance_value, g.competition_id AS game_value
FROM joined WHERE a.competition_id != g.competition_id
UNION ALL
SELECT player_id, appearance_id, game_id, 'date', a.date::TEXT, g.date::TEXT
FROM joined WHERE a.date != g.date
UNION ALL
SELECT player_id, appearance_id, game_id, 'player_club_id', a.player_club_id::TEXT,
       g.home_club_id || ' or ' || g.away_club_id
FROM joined WHERE a.player_club_id != g.home_club_id AND a.player_club_id != g.away_club_id
