SELECT player_id, appearance_id, date, rank() OVER career AS appearance_no,
       (sum(ifnull(goals, 0)) OVER career)::BIGINT AS career_goals,
       (sum(ifnull(goals, 0)) OVER (career ROWS 4 PRECEDING))::BIGINT AS goals_last_5,
       (sum(ifnull(assists, 0)) OVER (career ROWS 4 PRECEDING))::BIGINT AS assists_last_5,
       (sum(ifnull(minutes_played, 0)) OVER (PARTITION BY player_id ORDER BY date
           RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS minutes_last_28_days
FROM {{current_appearances}}
WHERE date IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY date, appearance_id)
