SELECT player_id, competition_id, count(*) AS appearances, ifnull(sum(goals), 0)::BIGINT AS goals,
       ifnull(sum(assists), 0)::BIGINT AS assists, ifnull(sum(minutes_played), 0)::BIGINT AS minutes
FROM {{current_appearances}}
GROUP BY ALL
