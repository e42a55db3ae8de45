WITH played AS (
    SELECT a.* EXCLUDE (game_id, player_name),
           g.* EXCLUDE (competition_id, loaded_timestamp, source_file),
           if(a.player_club_id = g.home_club_id, 1, -1) AS side,
           ifnull(sign(g.home_club_goals - g.away_club_goals), 0) AS winner
    FROM {{stored_appearances}} a
    LEFT JOIN {{stg_games}} g ON g.game_id = a.game_id
)
SELECT md5(player_id || '-' || appearance_id) AS player_appearance_sk, p.name AS player_name,
       ifnull(c.name, 'Unknown') AS club_name, date_of_birth, appearance_date,
       year(appearance_date) - year(date_of_birth) AS appearance_age_in_years, season,
       yellow_cards, red_cards, goals, assists, minutes_played, home_club_goals, away_club_goals,
       if(side = 1, 'home', 'away') AS home_away,
       ['away', 'draw', 'home'][winner + 2] AS outcome,
       ['player_loss', 'draw', 'player_win'][side * winner + 2] AS player_win_loss,
       k.name AS competition_name, k.type AS competition_type,
       player_id, p.current_club_id AS club_id, game_id, appearance_id, home_club_id, away_club_id,
       played.loaded_timestamp AS appearance_loaded_timestamp
FROM played
JOIN raw_players p USING (player_id)
JOIN raw_clubs c ON c.club_id = player_club_id
LEFT JOIN raw_competitions k USING (competition_id)
