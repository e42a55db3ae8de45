SELECT table_name,
       ifnull(array_to_string([name FOR name, i IN names IF texts[i] IS NULL], ','), '')
           AS null_columns,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM {{raw_records}}
GROUP BY 1, 2
