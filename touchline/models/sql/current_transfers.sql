SELECT * FROM raw_transfers
QUALIFY row_number() OVER (
    PARTITION BY player_id, transfer_date, to_club_id
    ORDER BY loaded_timestamp DESC, transfer_fee DESC NULLS LAST,
             market_value_in_eur DESC NULLS LAST, from_club_id DESC NULLS LAST) = 1
