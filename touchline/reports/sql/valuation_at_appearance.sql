SELECT a.player_id, appearance_id, a.date AS appearance_date, v.date AS valuation_date,
       market_value_in_eur, a.date - v.date AS valuation_age_days
FROM {{current_appearances}} a
ASOF LEFT JOIN {{current_valuations}} v ON v.player_id = a.player_id AND v.date <= a.date
