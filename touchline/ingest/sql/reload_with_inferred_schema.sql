WITH well_formed AS (
    SELECT files.table_name, file_name, len(files.header) AS width, count(line_no) AS row_count
    FROM {{landed_files}} files
    LEFT JOIN {{landed_records}} USING (file_name)
    WHERE files.table_name IS NOT NULL AND files.header IS NOT NULL
    GROUP BY ALL
    HAVING count(line_no) = count(fields)
), last_files AS (
    FROM well_formed QUALIFY file_name = max(file_name) OVER (PARTITION BY table_name)
)
SELECT table_name, column_position, column_name, inferred_type AS data_type,
       file_name AS loaded_from, row_count, null_count
FROM last_files JOIN {{infer_landing_schemas}} USING (file_name)
UNION ALL
SELECT table_name, width + 1, 'loaded_timestamp', 'timestamp', file_name, row_count, 0
FROM last_files
UNION ALL
SELECT table_name, width + 2, 'source_file', 'string', file_name, row_count, 0 FROM last_files
