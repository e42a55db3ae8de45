SELECT table_name, column_name,
       row_number() OVER (own ORDER BY count(*) DESC, value) AS place,
       value AS value_text, count(*) AS value_count, count(*) / sum(count(*)) OVER own AS share
FROM {{raw_cells}}
WHERE table_name IN ('raw_appearances', 'raw_players') AND value IS NOT NULL
  AND column_name NOT IN ('loaded_timestamp', 'source_file')
GROUP BY table_name, column_name, value
WINDOW own AS (PARTITION BY table_name, column_name)
QUALIFY place <= 10
