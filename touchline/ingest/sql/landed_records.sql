SELECT file_name, table_name, line_no, line_text, header,
       CASE WHEN len(fields) = len(header)
            THEN [if(field IN ('', 'NULL', 'null'), NULL, field) FOR field IN fields] END AS fields
FROM {{split_lines}}
JOIN {{landed_files}} USING (file_name)
WHERE NOT is_header
