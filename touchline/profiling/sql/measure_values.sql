-- Each measure has at least one row, if only with a null.
SELECT table_name, column_name, try_cast(value AS DOUBLE) AS x
FROM {{raw_columns}}
LEFT JOIN {{raw_cells}} USING (table_name, column_name)
WHERE column_name IN ('yellow_cards', 'red_cards', 'goals', 'assists', 'minutes_played',
                      'home_club_goals', 'away_club_goals', 'height_in_cm', 'transfer_fee',
                      'market_value_in_eur')
