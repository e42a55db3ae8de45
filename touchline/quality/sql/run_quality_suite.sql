SELECT * FROM {{check_source_layer}}
UNION ALL SELECT * FROM {{check_staging_layer}}
UNION ALL SELECT * FROM {{intermediate_checks}}
UNION ALL SELECT * FROM {{check_gold_layer}}
