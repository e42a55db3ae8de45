-- Reads `tests` and `cells` (table_name, column_name, value), defined by the enclosing statement.
-- A test's rule is 'key', 'required', 'link', 'required link' or 'list'.
WITH counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
     checks AS (
         SELECT *, unnest(CASE rule WHEN 'key' THEN ['not_null', 'unique']
                                    WHEN 'required' THEN ['not_null']
                                    WHEN 'link' THEN ['relationship']
                                    WHEN 'required link' THEN ['not_null', 'relationship']
                                    ELSE ['accepted_values'] END) AS check_name
         FROM (SELECT *, unnest(string_split(column_names, ' ')) AS column_name FROM tests)
     )
SELECT checks.table_name, checks.column_name, check_name,
       coalesce(sum(CASE
           WHEN own.value IS NULL THEN if(check_name = 'not_null', own.n, 0)
           WHEN check_name = 'unique' THEN (own.n > 1)::INT
           WHEN check_name = 'relationship' THEN if(parent.n IS NULL, own.n, 0)
           WHEN check_name = 'accepted_values'
               THEN (own.value NOT IN string_split(detail, ' '))::INT
       END), 0)::BIGINT AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM checks
LEFT JOIN counts own USING (table_name, column_name)
LEFT JOIN counts parent
    ON parent.table_name || '.' || parent.column_name = detail AND parent.value = own.value
GROUP BY 1, 2, 3
