SELECT grain, if(grain = 'all', NULL, fact.player_id) AS player_id,
       if(grain = 'competition', fact.competition_name, NULL) AS competition_name,
       count(DISTINCT season) AS seasons, sum(total_appearances)::BIGINT AS appearances,
       ifnull(sum(total_goals), 0)::BIGINT AS goals,
       ifnull(sum(total_assists), 0)::BIGINT AS assists,
       sum(total_minutes_played)::BIGINT AS minutes, sum(games_won)::BIGINT AS games_won,
       goals * 90 / minutes AS goals_per_90, sum(games_won) / appearances AS win_share
FROM (SELECT *, unnest(['competition', 'career', 'all']) AS grain
      FROM {{fct_player_performance}}) fact
GROUP BY 1, 2, 3
