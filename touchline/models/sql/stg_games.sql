SELECT md5(game_id::VARCHAR) AS game_sk, * RENAME (date AS game_date)
FROM raw_games
WHERE home_club_id IN (SELECT club_id FROM raw_clubs)
  AND away_club_id IN (SELECT club_id FROM raw_clubs)
