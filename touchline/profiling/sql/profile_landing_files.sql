SELECT file_name,
       CASE WHEN files.header IS NULL THEN 'empty'
            WHEN count(fields) < count(line_no) THEN 'unreadable' ELSE 'profiled' END AS status,
       if(status = 'profiled', count(fields), NULL) AS row_count,
       if(status = 'profiled', len(files.header), NULL) AS column_count,
       if(status = 'profiled', ifnull(sum(len(fields) - list_count(fields)), 0), NULL)::BIGINT
           AS missing_cells,
       if(status = 'profiled', count(fields) - count(DISTINCT fields), NULL) AS duplicate_rows
FROM {{landed_files}} files
LEFT JOIN {{landed_records}} USING (file_name)
WHERE file_name LIKE '%.csv'
GROUP BY file_name, files.header
