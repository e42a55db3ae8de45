SELECT table_name, count(texts) AS row_count, column_count,
       ifnull(sum(len(texts) - list_count(texts)), 0)::BIGINT AS missing_cells,
       count(texts) FILTER (len(texts) = list_count(texts)) AS complete_rows,
       count(texts) - count(DISTINCT texts) AS duplicate_rows
FROM (SELECT table_name, count(*) AS column_count FROM {{raw_columns}} GROUP BY ALL)
LEFT JOIN {{raw_records}} USING (table_name)
GROUP BY table_name, column_count
