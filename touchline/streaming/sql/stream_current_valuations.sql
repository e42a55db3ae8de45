SELECT DISTINCT ON (player_id)
       player_id, date AS valuation_date, market_value_in_eur, previous_date, previous_value,
       value_change
FROM {{valuation_changes}}
ORDER BY date DESC
