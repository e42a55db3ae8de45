SELECT * FROM (
    SELECT player_id, name AS player_name, count(season) AS seasons,
           ifnull(sum(appearances), 0)::BIGINT AS appearances,
           ifnull(sum(goals), 0)::BIGINT AS goals,
           ifnull(sum(assists), 0)::BIGINT AS assists, ifnull(sum(minutes), 0)::BIGINT AS minutes,
           first(season ORDER BY goals DESC, season DESC) AS best_season
    FROM raw_players LEFT JOIN {{player_seasons}} USING (player_id)
    GROUP BY ALL
) JOIN (
    SELECT player_id, count(t.source_file) AS transfers, sum(transfer_fee) AS total_fees,
           max(transfer_fee) AS highest_fee, max(transfer_date) AS last_transfer_date
    FROM raw_players LEFT JOIN {{current_transfers}} t USING (player_id)
    GROUP BY ALL
) USING (player_id)
