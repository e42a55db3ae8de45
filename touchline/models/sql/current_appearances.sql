SELECT * FROM raw_appearances
WHERE player_id IS NOT NULL AND appearance_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, appearance_id ORDER BY loaded_timestamp DESC) = 1
