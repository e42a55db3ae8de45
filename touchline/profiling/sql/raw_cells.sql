SELECT table_name, unnest(names) AS column_name, unnest(texts) AS value FROM {{raw_records}}
