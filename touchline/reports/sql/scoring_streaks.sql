WITH runs AS (
    SELECT *, rank() OVER (PARTITION BY player_id ORDER BY date, appearance_id)
              - rank() OVER (PARTITION BY player_id, goals > 0 ORDER BY date, appearance_id) AS run
    FROM {{current_appearances}}
    WHERE date IS NOT NULL
)
SELECT player_id, first(appearance_id ORDER BY date, appearance_id) AS first_appearance_id,
       min(date) AS start_date, max(date) AS end_date, count(*) AS appearances,
       sum(goals)::BIGINT AS goals
FROM runs
WHERE runs.goals > 0
GROUP BY player_id, run
HAVING count(*) >= 3
