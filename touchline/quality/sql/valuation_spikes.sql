SELECT player_id, date, market_value_in_eur,
       lag(market_value_in_eur) OVER history AS previous_value,
       lead(market_value_in_eur) OVER history AS next_value
FROM {{current_valuations}}
WHERE market_value_in_eur > 0
WINDOW history AS (PARTITION BY player_id ORDER BY date)
QUALIFY (market_value_in_eur / previous_value >= 4 AND market_value_in_eur / next_value >= 4)
     OR (previous_value / market_value_in_eur >= 4 AND next_value / market_value_in_eur >= 4)
