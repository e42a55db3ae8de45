WITH moves AS (
    SELECT DISTINCT player_id, transfer_date FROM raw_transfers WHERE transfer_date IS NOT NULL
), played AS (
    SELECT player_id, transfer_date,
           count(*) FILTER (period = -1) AS appearances_before,
           count(*) FILTER (period = 0) AS appearances_after,
           ifnull(sum(minutes_played) FILTER (period = -1), 0)::BIGINT AS minutes_before,
           ifnull(sum(minutes_played) FILTER (period = 0), 0)::BIGINT AS minutes_after,
           ifnull(sum(goals) FILTER (period = -1), 0)::BIGINT AS goals_before,
           ifnull(sum(goals) FILTER (period = 0), 0)::BIGINT AS goals_after
    FROM (SELECT *, floor((date - transfer_date) / 365) AS period
          FROM moves LEFT JOIN {{current_appearances}} USING (player_id))
    GROUP BY ALL
), valued AS (
    SELECT player_id, transfer_date,
           arg_max(market_value_in_eur, date) FILTER (period = -1) AS value_before,
           arg_max(market_value_in_eur, date) FILTER (period = 0) AS value_after
    FROM (SELECT *, floor((date - transfer_date) / 365) AS period
          FROM moves LEFT JOIN {{current_valuations}} USING (player_id))
    GROUP BY ALL
)
SELECT *, (value_after - value_before)::DECIMAL(19, 2) AS value_change
FROM played JOIN valued USING (player_id, transfer_date)
