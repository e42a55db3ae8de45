SELECT table_name, column_name, count(value) AS value_count,
       count(value) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(value) FILTER (regexp_matches(value, '[^ ]') AND (value LIKE ' %' OR value LIKE '% '))
           AS padded_count,
       count(value) FILTER (regexp_matches(value, '[^[:ascii:]]')) AS non_ascii_count,
       ifnull(sum(len(regexp_extract_all(value, '[^ ]+'))), 0)::BIGINT AS word_count,
       min(len(value)) AS min_length, max(len(value)) AS max_length, avg(len(value)) AS mean_length
FROM {{raw_columns}}
LEFT JOIN {{raw_cells}} USING (table_name, column_name)
WHERE data_type = 'string'
GROUP BY ALL
