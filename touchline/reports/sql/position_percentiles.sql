SELECT player_id, season, position, minutes,
       (goals + assists) * 90 / minutes AS contributions_per_90,
       wins / appearances AS win_share, count(*) OVER alike AS peers,
       percent_rank() OVER (alike ORDER BY (goals + assists) / minutes) AS contributions_percentile,
       percent_rank() OVER (alike ORDER BY wins / appearances) AS win_percentile
FROM {{player_seasons}} JOIN raw_players USING (player_id)
WHERE minutes >= 450 AND position IN ('Attack', 'Defender', 'Goalkeeper', 'Midfield')
WINDOW alike AS (PARTITION BY season, position)
