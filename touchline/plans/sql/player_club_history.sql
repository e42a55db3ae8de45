WITH days AS (
    SELECT DISTINCT ON (player_id, date) player_id, date, current_club_id AS club_id
    FROM raw_player_valuations
    WHERE date IS NOT NULL AND current_club_id IS NOT NULL
    ORDER BY loaded_timestamp DESC, current_club_id DESC
), spells AS (
    SELECT player_id, club_id, min(date) AS valid_from, count(*) AS observations
    FROM (SELECT *, rank() OVER (PARTITION BY player_id ORDER BY date)
                    - rank() OVER (PARTITION BY player_id, club_id ORDER BY date) AS spell
          FROM days)
    GROUP BY player_id, club_id, spell
)
SELECT player_id, rank() OVER career AS version, club_id, valid_from,
       lead(valid_from) OVER career AS valid_to, valid_to IS NULL AS is_current, observations
FROM spells
WINDOW career AS (PARTITION BY player_id ORDER BY valid_from)
