SELECT * EXCLUDE (current_club_id, position, height_in_cm, date_of_birth, source_file)
FROM {{stg_players}}
