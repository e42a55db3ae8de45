-- The records of all accepted files. `record` maps each header name to its value.
SELECT table_name, line_no, map(list(column_name), list(value)) AS record,
       TIMESTAMP '2026-07-29 12:00:00' AS loaded_timestamp, file_name AS source_file
FROM {{landed_values}}
WHERE is_first AND file_name IN (SELECT file_name FROM {{load_landing_zone}}
    WHERE status = 'loaded')
GROUP BY ALL
