WITH played AS (
    SELECT a.*, season,
           CASE WHEN home_club_id = away_club_id THEN NULL
                WHEN player_club_id = home_club_id THEN home_club_goals - away_club_goals
                WHEN player_club_id = away_club_id THEN away_club_goals - home_club_goals
                    END AS margin
    FROM {{current_appearances}} a JOIN raw_games USING (game_id)
    WHERE season IS NOT NULL
)
SELECT player_id, player_club_id, season, competition_id, count(*) AS appearances,
       ifnull(sum(goals), 0)::BIGINT AS goals, ifnull(sum(assists), 0)::BIGINT AS assists,
       ifnull(sum(minutes_played), 0)::BIGINT AS minutes,
       if(minutes > 0, ifnull(sum(goals), 0) * 90 / minutes, NULL) AS goals_per_90,
       count(*) FILTER (margin > 0) AS games_won, count(*) FILTER (margin = 0) AS games_drawn,
       count(*) FILTER (margin < 0) AS games_lost
FROM played
GROUP BY 1, 2, 3, 4
