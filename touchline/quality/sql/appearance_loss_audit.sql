WITH screened AS (
    SELECT a.*, CASE WHEN c.club_id IS NULL THEN 'unknown_club'
                     WHEN p.player_id IS NULL THEN 'unknown_player'
                     WHEN appearance_id IS NULL THEN 'no_id' END AS early
    FROM raw_appearances a
    LEFT JOIN raw_clubs c ON c.club_id = ifnull(player_club_id, 0)
    LEFT JOIN raw_players p ON p.player_id = a.player_id
), matched AS (
    SELECT a.source_file, player_id, season, k.name, minutes_played,
           coalesce(early, CASE
               WHEN row_number() OVER (PARTITION BY early, player_id, appearance_id
                                       ORDER BY a.loaded_timestamp DESC) > 1 THEN 'superseded'
               WHEN g.game_id IS NULL THEN 'no_game'
               WHEN season IS NULL THEN 'no_season' END) AS lost
    FROM screened a
    LEFT JOIN {{stg_games}} g ON g.game_id = a.game_id
    LEFT JOIN raw_competitions k ON k.competition_id = a.competition_id
)
SELECT source_file, fate, count(*) AS row_count
FROM (
    SELECT source_file, coalesce(lost, if(
        sum(minutes_played) OVER (PARTITION BY lost, player_id, season, name) > 0,
        'counted', 'no_minutes')) AS fate
    FROM matched
)
GROUP BY ALL
