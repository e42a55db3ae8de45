-- Rates are rounded half away from zero in integer arithmetic.
WITH totals AS (
    SELECT player_id, club_id, season, competition_name, count(*) AS games,
           sum(yellow_cards) AS yellow, sum(red_cards) AS red, sum(goals) AS scored,
           sum(assists) AS assisted, sum(minutes_played) AS played,
           histogram(player_win_loss) AS results, min(appearance_loaded_timestamp) AS first_load
    FROM {{int_player_appearances}}
    GROUP BY ALL
)
SELECT md5(concat_ws('-', player_id, coalesce(club_id::VARCHAR, '_dbt_utils_surrogate_key_null_'),
                     season, coalesce(competition_name, '_dbt_utils_surrogate_key_null_')))
           AS player_performance_sk,
       player_id, club_id, season, competition_name, games AS total_appearances,
       yellow::BIGINT AS total_yellow_cards, red::BIGINT AS total_red_cards,
       scored::BIGINT AS total_goals, assisted::BIGINT AS total_assists,
       played::BIGINT AS total_minutes_played,
       ((2 * played + games) // (2 * games))::DECIMAL(10, 0) AS avg_mins_per_appearance,
       ((sign(scored) * ((1800 * abs(scored) + played) // (2 * played)))::BIGINT * 0.1)
           ::DECIMAL(10, 1) AS avg_goals_per_90_mins,
       ifnull(results['player_win'], 0)::BIGINT AS games_won,
       ifnull(results['player_loss'], 0)::BIGINT AS games_lost,
       ifnull(results['draw'], 0)::BIGINT AS games_drawn,
       first_load AS first_appearance_loaded_timestamp
FROM totals
WHERE season IS NOT NULL AND played > 0
