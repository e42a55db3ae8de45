SELECT md5(club_id::VARCHAR) AS club_sk, club_id, name, loaded_timestamp
FROM raw_clubs
