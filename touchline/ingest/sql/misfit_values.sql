SELECT * FROM {{landed_values}}
JOIN {{declared_columns}} USING (table_name, column_name)
WHERE is_first AND value IS NOT NULL AND NOT list_contains(fitting_types, declared_type)
