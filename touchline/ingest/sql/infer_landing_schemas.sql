SELECT file_name, column_position, columns.column_name,
       CASE count(value)
            WHEN 0 THEN 'string'
            WHEN count(fitting_types[1]) THEN 'bigint'
            WHEN count(fitting_types[2]) THEN 'decimal(18,2)'
            WHEN count(fitting_types[3]) THEN 'date'
            WHEN count(fitting_types[4]) THEN 'timestamp'
            WHEN count(fitting_types[5]) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(value) AS null_count
FROM (
    SELECT file_name, unnest(header) AS column_name,
           generate_subscripts(header, 1) AS column_position
    FROM {{landed_files}}
    WHERE file_name LIKE '%.csv'
) columns
LEFT JOIN {{landed_values}} USING (file_name, column_position)
GROUP BY ALL
