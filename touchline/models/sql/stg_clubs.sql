SELECT md5(club_id::VARCHAR) AS club_sk,
       * EXCLUDE (url) REPLACE (ifnull(coach_name, 'Unknown') AS coach_name), url
FROM raw_clubs
