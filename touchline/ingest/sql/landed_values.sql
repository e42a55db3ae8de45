WITH cells AS (
    SELECT file_name, table_name, line_no, line_text, header, unnest(header) AS column_name,
           unnest(fields) AS value, generate_subscripts(fields, 1) AS column_position
    FROM {{landed_records}}
    WHERE fields IS NOT NULL
)
SELECT *, list_position(header, column_name) = column_position AS is_first,
       [if(regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL,
           'bigint', NULL),
        if(regexp_full_match(value, '-?[0-9]{1,16}(\.[0-9][0-9]?)?'), 'decimal(18,2)', NULL),
        if(try_cast(value AS DATE)::VARCHAR = value AND len(value) = 10, 'date', NULL),
        if(try_cast(value AS TIMESTAMP)::VARCHAR = value AND len(value) = 19, 'timestamp', NULL),
        if(lower(value) IN ('true', 'false'), 'boolean', NULL), 'string'] AS fitting_types
FROM cells
