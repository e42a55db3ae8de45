SELECT competition_id, date_trunc('week', date)::DATE AS week_start, count(*) AS appearances,
       ifnull(sum(goals), 0)::BIGINT AS goals, ifnull(sum(minutes_played), 0)::BIGINT AS minutes
FROM (SELECT DISTINCT ON (player_id, appearance_id) * FROM raw_appearances
      ORDER BY loaded_timestamp)
WHERE player_id IS NOT NULL AND appearance_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
