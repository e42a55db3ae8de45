-- Reads `accepted`, which the enclosing statement defines.
SELECT record['game_id']::BIGINT AS game_id,
       record['competition_id'] AS competition_id,
       record['home_club_id']::BIGINT AS home_club_id,
       record['away_club_id']::BIGINT AS away_club_id,
       record['season']::BIGINT AS season,
       record['date']::DATE AS date,
       record['home_club_goals']::BIGINT AS home_club_goals,
       record['away_club_goals']::BIGINT AS away_club_goals,
       loaded_timestamp, source_file, line_no
FROM accepted
WHERE table_name = 'raw_games'
