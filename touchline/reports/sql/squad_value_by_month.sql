WITH months AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2016-07-01', DATE '2026-06-01', INTERVAL 1 MONTH) series(month)
), in_force AS (
    SELECT DISTINCT ON (player_id, month_end) *
    FROM {{current_valuations}} JOIN months ON date BETWEEN month_end - 365 AND month_end
    ORDER BY date DESC
)
SELECT current_club_id AS club_id, month_end, count(*) AS players,
       sum(market_value_in_eur) AS squad_value, max(market_value_in_eur) AS top_value
FROM in_force
WHERE current_club_id IS NOT NULL
GROUP BY ALL
