SELECT table_name, column_name, column_position, ifnull(sum(n), 0)::BIGINT AS row_count,
       ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, count(value) FILTER (n = 1) AS single_count
FROM {{raw_columns}}
LEFT JOIN (SELECT *, count(*) AS n FROM {{raw_cells}} GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL
