SELECT table_name, column_name, data_type AS declared_type
FROM {{raw_columns}}
WHERE column_name NOT IN ('loaded_timestamp', 'source_file')
