-- Reads `accepted`, which the enclosing statement defines.
SELECT record['player_id']::BIGINT AS player_id,
       record['current_club_id']::BIGINT AS current_club_id,
       record['name'] AS name,
       record['country_of_citizenship'] AS country_of_citizenship,
       record['position'] AS position,
       record['sub_position'] AS sub_position,
       record['foot'] AS foot,
       record['height_in_cm']::BIGINT AS height_in_cm,
       record['date_of_birth']::DATE AS date_of_birth,
       record['last_season']::BIGINT AS last_season,
       loaded_timestamp, source_file, line_no
FROM accepted
WHERE table_name = 'raw_players'
