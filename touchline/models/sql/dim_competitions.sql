SELECT md5(competition_id) AS competition_sk, competition_id, name, type, sub_type, country_name,
       loaded_timestamp
FROM raw_competitions
