-- Reads `accepted`, which the enclosing statement defines.
SELECT record['competition_id'] AS competition_id,
       record['country_id']::BIGINT AS country_id,
       record['domestic_league_code'] AS domestic_league_code,
       record['name'] AS name,
       record['type'] AS type,
       record['sub_type'] AS sub_type,
       record['country_name'] AS country_name,
       record['confederation'] AS confederation,
       record['is_major_national_league']::BOOLEAN AS is_major_national_league,
       record['url'] AS url,
       loaded_timestamp, source_file, line_no
FROM accepted
WHERE table_name = 'raw_competitions'
