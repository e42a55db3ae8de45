-- Reads `accepted`, which the enclosing statement defines.
SELECT record['player_id']::BIGINT AS player_id,
       record['current_club_id']::BIGINT AS current_club_id,
       record['date']::DATE AS date,
       record['market_value_in_eur']::DECIMAL(18,2) AS market_value_in_eur,
       loaded_timestamp, source_file, line_no
FROM accepted
WHERE table_name = 'raw_player_valuations'
