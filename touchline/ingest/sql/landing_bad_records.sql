SELECT file_name, line_no, 'bad_value' AS reason,
       arg_min(column_name, column_position) AS column_name,
       arg_min(value, column_position) AS bad_value, line_text
FROM {{misfit_values}}
GROUP BY ALL
UNION ALL
SELECT file_name, line_no, 'field_count', NULL, NULL, line_text
FROM {{landed_records}}
WHERE fields IS NULL AND table_name IN (SELECT table_name FROM {{declared_columns}})
