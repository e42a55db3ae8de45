WITH cells AS (
    SELECT DISTINCT player_id, appearance_id, loaded_timestamp,
           unnest(json_keys(to_json(a))) AS column_name, unnest(to_json(a) ->> '$.*') AS value
    FROM raw_appearances a
)
SELECT now.* EXCLUDE (value), was.value AS old_value, now.value AS new_value
FROM cells now
ASOF JOIN cells was
    ON was.player_id = now.player_id AND was.appearance_id = now.appearance_id
   AND was.column_name = now.column_name AND was.loaded_timestamp < now.loaded_timestamp
WHERE now.column_name NOT IN ('loaded_timestamp', 'source_file')
  AND was.value IS DISTINCT FROM now.value
