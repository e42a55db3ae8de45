SELECT player_id, date, market_value_in_eur, lag(date) OVER history AS previous_date,
       lag(market_value_in_eur) OVER history AS previous_value,
       (market_value_in_eur - previous_value)::DECIMAL(19, 2) AS value_change,
       value_change::DOUBLE / nullif(previous_value, 0) AS change_ratio,
       max(market_value_in_eur) OVER history AS peak_value
FROM {{current_valuations}}
WINDOW history AS (PARTITION BY player_id ORDER BY date)
