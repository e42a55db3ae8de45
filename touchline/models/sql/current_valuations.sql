SELECT * FROM raw_player_valuations
WHERE date IS NOT NULL AND market_value_in_eur IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id, date
    ORDER BY loaded_timestamp DESC, market_value_in_eur DESC, current_club_id DESC NULLS LAST) = 1
