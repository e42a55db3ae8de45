SELECT player_id, transfer_date, from_club_id, to_club_id, transfer_fee, market_value_in_eur,
       (transfer_fee - market_value_in_eur)::DECIMAL(19, 2) AS premium,
       transfer_fee::DOUBLE / nullif(market_value_in_eur, 0) AS fee_to_value
FROM raw_transfers
