WITH RECURSIVE
    sides AS (SELECT DISTINCT game_id, player_club_id, player_id FROM {{current_appearances}}),
    partners AS (
        SELECT own.player_id, other.player_id AS partner_id
        FROM sides own JOIN sides other USING (game_id, player_club_id)
        WHERE own.player_id != other.player_id
        GROUP BY ALL
        HAVING count(DISTINCT game_id) >= 20
    ),
    reach(player_id, reached) AS (
        SELECT player_id, player_id FROM partners GROUP BY ALL HAVING player_id < min(partner_id)
        UNION
        SELECT partner_id, reached FROM reach JOIN partners USING (player_id)
    )
SELECT player_id, count(DISTINCT partner_id) AS partners, min(reached) AS group_id,
       count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM partners JOIN reach USING (player_id)
GROUP BY player_id
