WITH accepted AS {{accepted_records}},
     new_appearances AS (
         SELECT DISTINCT ON (appearance_id) * EXCLUDE (line_no) FROM {{landed_appearances}}
         WHERE appearance_id IS NOT NULL ORDER BY source_file DESC, line_no DESC
     ),
     appearances AS (
         FROM new_appearances
         UNION ALL FROM raw_appearances ANTI JOIN new_appearances USING (appearance_id)
     ),
     new_games AS (
         SELECT DISTINCT ON (game_id) * EXCLUDE (line_no) FROM {{landed_games}}
         WHERE game_id IS NOT NULL ORDER BY source_file DESC, line_no DESC
     ),
     games AS (
         FROM new_games
         UNION ALL FROM raw_games ANTI JOIN new_games USING (game_id)
     ),
     new_players AS (
         SELECT DISTINCT ON (player_id) * EXCLUDE (line_no) FROM {{landed_players}}
         WHERE player_id IS NOT NULL ORDER BY source_file DESC, line_no DESC
     ),
     players AS (
         FROM new_players
         UNION ALL FROM raw_players ANTI JOIN new_players USING (player_id)
     ),
     new_clubs AS (
         SELECT DISTINCT ON (club_id) * EXCLUDE (line_no) FROM {{landed_clubs}}
         WHERE club_id IS NOT NULL ORDER BY source_file DESC, line_no DESC
     ),
     clubs AS (
         FROM new_clubs
         UNION ALL FROM raw_clubs ANTI JOIN new_clubs USING (club_id)
     ),
     new_competitions AS (
         SELECT DISTINCT ON (competition_id) * EXCLUDE (line_no) FROM {{landed_competitions}}
         WHERE competition_id IS NOT NULL ORDER BY source_file DESC, line_no DESC
     ),
     competitions AS (
         FROM new_competitions
         UNION ALL FROM raw_competitions ANTI JOIN new_competitions USING (competition_id)
     )
SELECT * FROM (
    WITH raw_appearances AS (FROM appearances),
         raw_games AS (FROM games),
         raw_players AS (FROM players),
         raw_clubs AS (FROM clubs),
         raw_competitions AS (FROM competitions)
    FROM {{fct_player_performance}}
)
