SELECT player_id, season, count(*) AS competitions, sum(total_appearances)::BIGINT AS appearances,
       ifnull(sum(total_goals), 0)::BIGINT AS goals,
       ifnull(sum(total_assists), 0)::BIGINT AS assists,
       sum(total_minutes_played)::BIGINT AS minutes, sum(games_won)::BIGINT AS wins
FROM {{fct_player_performance}}
GROUP BY ALL
