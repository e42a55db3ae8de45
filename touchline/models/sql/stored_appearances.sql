SELECT * FROM {{stg_appearances}}
WHERE appearance_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, appearance_id ORDER BY loaded_timestamp DESC) = 1
