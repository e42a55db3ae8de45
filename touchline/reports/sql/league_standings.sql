WITH sides AS (
    SELECT competition_id, season, unnest([home_club_id, away_club_id]) AS club_id,
           unnest([home_club_goals, away_club_goals]) AS own,
           unnest([away_club_goals, home_club_goals]) AS other
    FROM {{stg_games}} JOIN raw_competitions USING (competition_id)
    WHERE type = 'league' AND home_club_id != away_club_id
      AND season + home_club_goals + away_club_goals IS NOT NULL
), totals AS (
    SELECT competition_id, season, club_id, count(*) AS played,
           count(*) FILTER (own > other) AS won,
           count(*) FILTER (own = other) AS drawn, count(*) FILTER (own < other) AS lost,
           sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against,
           3 * won + drawn AS points
    FROM sides GROUP BY 1, 2, 3
)
SELECT competition_id, season, club_id,
       rank() OVER (PARTITION BY competition_id, season ORDER BY points DESC,
                    goals_for - goals_against DESC, goals_for DESC, club_id) AS place,
       * EXCLUDE (competition_id, season, club_id)
FROM totals
