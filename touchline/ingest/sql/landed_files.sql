SELECT file_name, coalesce(fields, string_split(line_text, ',')) AS header,
       CASE WHEN regexp_full_match(file_name, '.*_[0-9]+\.csv')
            THEN 'raw_' || regexp_replace(file_name, '_[0-9]+\.csv$', '') END AS table_name
FROM (SELECT DISTINCT file_name FROM landing_lines)
LEFT JOIN (FROM {{split_lines}} WHERE is_header) USING (file_name)
