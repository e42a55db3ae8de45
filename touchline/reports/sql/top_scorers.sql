SELECT season, competition_name,
       rank() OVER (PARTITION BY season, competition_name ORDER BY total_goals DESC,
                    total_assists DESC NULLS LAST, total_minutes_played, player_id) AS place,
       player_id, name AS player_name, total_goals, total_assists, total_minutes_played,
       avg_goals_per_90_mins
FROM {{fct_player_performance}} JOIN raw_players USING (player_id)
WHERE competition_name IS NOT NULL AND total_goals > 0
QUALIFY place <= 10
