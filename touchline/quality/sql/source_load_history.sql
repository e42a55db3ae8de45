SELECT table_name, loaded_timestamp, count(*) AS row_count,
       count(*) FILTER (day + 31 < loaded_timestamp::DATE) AS late_rows,
       loaded_timestamp::DATE - min(day) AS max_delay_days,
       loaded_timestamp::DATE - lag(loaded_timestamp::DATE) OVER loads AS days_since_previous,
       count(*) / lag(count(*)) OVER loads AS size_ratio
FROM (
    SELECT 'raw_appearances', loaded_timestamp, date FROM raw_appearances
    UNION ALL SELECT 'raw_games', loaded_timestamp, date FROM raw_games
    UNION ALL SELECT 'raw_transfers', loaded_timestamp, transfer_date FROM raw_transfers
    UNION ALL SELECT 'raw_player_valuations', loaded_timestamp, date FROM raw_player_valuations
) events(table_name, loaded_timestamp, day)
GROUP BY table_name, loaded_timestamp
WINDOW loads AS (PARTITION BY table_name ORDER BY loaded_timestamp)
