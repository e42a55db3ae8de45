WITH declared AS {{declared_columns}},
     files AS (FROM {{landed_files}} SEMI JOIN declared USING (table_name))
SELECT file_name, column_name, 'mistyped' AS finding, declared_type, count(*) AS misfits
FROM {{misfit_values}}
GROUP BY ALL
UNION
SELECT file_name, column_name, 'missing', declared_type, NULL
FROM files JOIN declared USING (table_name)
WHERE NOT list_contains(header, column_name)
UNION
SELECT file_name, column_name, 'extra', NULL, NULL
FROM (SELECT *, unnest(header) AS column_name FROM files)
ANTI JOIN declared USING (table_name, column_name)
