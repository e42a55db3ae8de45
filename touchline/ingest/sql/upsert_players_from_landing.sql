WITH accepted AS {{accepted_records}},
     updates AS (
         SELECT DISTINCT ON (player_id) * EXCLUDE (line_no)
         FROM {{landed_players}}
         WHERE player_id IS NOT NULL
         ORDER BY source_file DESC, line_no DESC
     )
SELECT *, if(player_id IN (SELECT player_id FROM raw_players), 'updated', 'inserted') AS action
FROM updates
UNION ALL
SELECT *, 'kept' FROM raw_players ANTI JOIN updates USING (player_id)
