WITH loads AS (
         SELECT loaded_timestamp, row_number() OVER w AS load, lead(loaded_timestamp) OVER w AS next
         FROM (SELECT DISTINCT loaded_timestamp FROM player_master_loads)
         WINDOW w AS (ORDER BY loaded_timestamp)
     ),
     listed AS (
         SELECT *, load - row_number() OVER (
                    PARTITION BY player_id, current_club_id, name, country_of_citizenship, position,
                                 sub_position, foot, height_in_cm, date_of_birth, last_season
                    ORDER BY load) AS island
         FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM player_master_loads)
         JOIN loads USING (loaded_timestamp)
     ),
     spells AS (
         SELECT * EXCLUDE (loaded_timestamp, load, next),
                min(loaded_timestamp) AS valid_from, max(load) AS last_load
         FROM listed GROUP BY ALL
     )
SELECT player_id, row_number() OVER w AS version, current_club_id, name, country_of_citizenship,
       position, sub_position, foot, height_in_cm, date_of_birth, last_season,
       valid_from, next AS valid_to, next IS NULL AS is_current,
       CASE WHEN next = lead(valid_from) OVER w THEN 'changed'
            WHEN next IS NOT NULL THEN 'removed' END AS end_reason
FROM spells JOIN loads ON load = last_load
WINDOW w AS (PARTITION BY player_id ORDER BY valid_from)
