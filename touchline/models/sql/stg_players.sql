SELECT md5(player_id::VARCHAR) AS player_sk, player_id, current_club_id, name AS player_name,
       country_of_citizenship AS nationality, position, sub_position,
       ifnull(foot, 'Unknown') AS foot, height_in_cm, date_of_birth,
       2026 - year(date_of_birth) AS age_in_years, last_season, loaded_timestamp, source_file
FROM raw_players
