SELECT file_name, declared.table_name,
       CASE WHEN declared.table_name IS NULL THEN 'ignored'
            WHEN header IS NULL THEN 'empty'
            WHEN NOT list_has_all(header, names) THEN 'bad_header'
            WHEN faulty THEN 'bad_record'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', filled - 1, 0)::BIGINT AS rows_loaded
FROM {{landed_files}} files
JOIN (SELECT file_name, count_if(line_text != '') AS filled FROM landing_lines GROUP BY ALL)
    USING (file_name)
LEFT JOIN (SELECT DISTINCT file_name, true AS faulty FROM {{landing_bad_records}}) USING (file_name)
LEFT JOIN (SELECT table_name, list(column_name) AS names FROM {{declared_columns}} GROUP BY ALL)
    declared ON declared.table_name = files.table_name
