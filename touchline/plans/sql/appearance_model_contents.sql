-- The rows of each key of the three models that appearances flow through.
SELECT model, key, list(content::TEXT ORDER BY content::TEXT) AS contents
FROM (
    SELECT 'stg_appearances', appearance_player_sk, to_json(t) FROM {{stg_appearances}} t
    UNION ALL SELECT 'int_player_appearances', player_appearance_sk, to_json(t)
              FROM {{int_player_appearances}} t
    UNION ALL SELECT 'fct_player_performance', player_performance_sk, to_json(t)
              FROM {{fct_player_performance}} t
) keyed(model, key, content)
GROUP BY ALL
