SELECT * FROM (
    SELECT a.*, concat_ws(',',
        if(appearance_id IS NULL, 'null_appearance_id', NULL),
        if(a.game_id IS NULL, 'null_game_id', NULL),
        if(a.player_id IS NULL, 'null_player_id', NULL),
        if(a.player_id IS DISTINCT FROM p.player_id, 'unknown_player', NULL),
        if(c.club_id IS NULL, 'unknown_club', NULL),
        if(a.game_id IS DISTINCT FROM g.game_id, 'unknown_game', NULL),
        if(a.competition_id IS DISTINCT FROM k.competition_id, 'unknown_competition', NULL),
        if(least(goals, assists) < 0, 'negative_measure', NULL)) AS reasons
    FROM raw_appearances a
    LEFT JOIN raw_players p ON p.player_id = a.player_id
    LEFT JOIN raw_clubs c ON c.club_id = ifnull(player_club_id, 0)
    LEFT JOIN raw_games g ON g.game_id = a.game_id
    LEFT JOIN raw_competitions k ON k.competition_id = a.competition_id
)
WHERE reasons != ''
