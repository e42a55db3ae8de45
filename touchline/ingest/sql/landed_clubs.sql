-- Reads `accepted`, which the enclosing statement defines.
SELECT record['club_id']::BIGINT AS club_id,
       record['domestic_competition_id'] AS domestic_competition_id,
       record['name'] AS name,
       record['total_market_value'] AS total_market_value,
       record['squad_size']::BIGINT AS squad_size,
       record['average_age']::DECIMAL(18,2) AS average_age,
       record['foreigners_number']::BIGINT AS foreigners_number,
       record['foreigners_percentage']::DECIMAL(18,2) AS foreigners_percentage,
       record['national_team_players']::BIGINT AS national_team_players,
       record['stadium_name'] AS stadium_name,
       record['stadium_seats']::BIGINT AS stadium_seats,
       record['net_transfer_record'] AS net_transfer_record,
       record['coach_name'] AS coach_name,
       record['last_season']::BIGINT AS last_season,
       record['url'] AS url,
       loaded_timestamp, source_file, line_no
FROM accepted
WHERE table_name = 'raw_clubs'
