WITH keyed(table_name, key_text, content, loaded) AS (
    SELECT 'raw_appearances', appearance_id,
           json_array(game_id, player_id, player_club_id, competition_id, player_name, date,
                      yellow_cards, red_cards, goals, assists, minutes_played), loaded_timestamp
    FROM raw_appearances WHERE appearance_id IS NOT NULL
    UNION ALL
    SELECT 'raw_transfers', concat(player_id, '|', transfer_date, '|', to_club_id),
           json_array(from_club_id, transfer_season, transfer_fee::TEXT, market_value_in_eur::TEXT),
           loaded_timestamp
    FROM raw_transfers
    UNION ALL
    SELECT 'raw_player_valuations', concat(player_id, '|', date),
           json_array(current_club_id, market_value_in_eur::TEXT), loaded_timestamp
    FROM raw_player_valuations
)
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT content::TEXT) AS versions,
       min(loaded) AS first_loaded, max(loaded) AS last_loaded
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
