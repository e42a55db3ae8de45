SELECT 'position' AS column_name, position AS bad_value, count(*) AS row_count,
       min(player_id) AS first_player_id
FROM raw_players
WHERE position NOT IN ('Attack', 'Defender', 'Goalkeeper', 'Midfield', 'Missing')
GROUP BY position
UNION ALL
SELECT 'foot', foot, count(*), min(player_id)
FROM raw_players
WHERE foot NOT IN ('Unknown', 'both', 'left', 'right')
GROUP BY foot
