SELECT position, year(date) - year(date_of_birth) AS age, count(DISTINCT player_id) AS players,
       count(*) AS appearances, ifnull(sum(minutes_played), 0)::BIGINT AS minutes,
       ifnull(sum(goals), 0)::BIGINT AS goals, ifnull(sum(assists), 0)::BIGINT AS assists,
       if(minutes > 0, ifnull(sum(goals), 0) * 90 / minutes, NULL) AS goals_per_90,
       if(minutes > 0, ifnull(sum(assists), 0) * 90 / minutes, NULL) AS assists_per_90
FROM {{current_appearances}} JOIN raw_players USING (player_id)
WHERE date IS NOT NULL AND date_of_birth IS NOT NULL
GROUP BY 1, 2
