SELECT * EXCLUDE (loaded_timestamp, source_file), count(*) AS copies,
       count(DISTINCT loaded_timestamp) AS loads
FROM raw_appearances
GROUP BY ALL
HAVING count(*) > 1
