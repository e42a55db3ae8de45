SELECT md5(competition_id) AS competition_sk, * EXCLUDE (url), url
FROM raw_competitions
