SELECT model,
       CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'gold' END
           AS layer,
       CASE WHEN layer = 'gold' THEN 'table'
            WHEN model = 'int_player_appearances' THEN 'incremental' ELSE 'view' END AS stored_as,
       count(key) AS row_count, count(DISTINCT key) AS distinct_keys
FROM {{model_parents}}
LEFT JOIN {{model_keys}} USING (model)
GROUP BY model
