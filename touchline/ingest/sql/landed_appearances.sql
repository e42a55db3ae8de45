-- Reads `accepted`, which the enclosing statement defines.
SELECT record['appearance_id'] AS appearance_id,
       record['game_id']::BIGINT AS game_id,
       record['player_id']::BIGINT AS player_id,
       record['player_club_id']::BIGINT AS player_club_id,
       record['competition_id'] AS competition_id,
       record['player_name'] AS player_name,
       record['date']::DATE AS date,
       record['yellow_cards']::BIGINT AS yellow_cards,
       record['red_cards']::BIGINT AS red_cards,
       record['goals']::BIGINT AS goals,
       record['assists']::BIGINT AS assists,
       record['minutes_played']::BIGINT AS minutes_played,
       loaded_timestamp, source_file, line_no
FROM accepted
WHERE table_name = 'raw_appearances'
