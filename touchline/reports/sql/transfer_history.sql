SELECT player_id, rank() OVER moves AS move_no, transfer_date, from_club_id, to_club_id,
       transfer_fee,
       market_value_in_eur, sum(ifnull(transfer_fee, 0)) OVER moves AS running_fees,
       transfer_date - lag(transfer_date) OVER moves AS days_since_previous,
       (market_value_in_eur - lag(market_value_in_eur) OVER moves)::DECIMAL(19, 2) AS value_change
FROM {{current_transfers}}
WHERE transfer_date IS NOT NULL
WINDOW moves AS (PARTITION BY player_id ORDER BY transfer_date, to_club_id NULLS FIRST)
