WITH measures AS (SELECT DISTINCT table_name, column_name FROM {{measure_values}}),
     pairs AS (
         SELECT table_name, a.column_name AS column_a, b.column_name AS column_b
         FROM measures a JOIN measures b USING (table_name) WHERE a.column_name < b.column_name
     ),
     points AS (
         SELECT pairs.*, texts[list_position(names, column_a)]::DOUBLE AS a,
                texts[list_position(names, column_b)]::DOUBLE AS b
         FROM pairs JOIN {{raw_records}} USING (table_name)
     ),
     ranked AS (
         SELECT *, rank() OVER (pair ORDER BY a) + count(*) OVER (pair ORDER BY a) AS rank_a,
                rank() OVER (pair ORDER BY b) + count(*) OVER (pair ORDER BY b) AS rank_b
         FROM points WHERE a + b IS NOT NULL
         WINDOW pair AS (PARTITION BY table_name, column_a, column_b)
     )
SELECT table_name, column_a, column_b, count(a) AS pair_count,
       nullif(corr(a, b), 'NaN') AS pearson, nullif(corr(rank_a, rank_b), 'NaN') AS spearman
FROM pairs LEFT JOIN ranked USING (table_name, column_a, column_b)
GROUP BY ALL
