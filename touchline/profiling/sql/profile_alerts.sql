WITH numbers AS (
    SELECT *, if(data_type IN ('bigint', 'decimal(18,2)'), try_cast(value AS DOUBLE), NULL) AS x
    FROM {{raw_cells}} JOIN {{raw_columns}} USING (table_name, column_name)
), figures AS (
    SELECT table_name, column_name, count(*) AS n, count(DISTINCT value) AS levels,
           avg((value IS NULL)::INT) AS nulls, avg((x = 0)::INT) AS zeros,
           if(min(x) < max(x), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skew
    FROM (SELECT *, shifted - avg(shifted) OVER (PARTITION BY table_name, column_name) AS d
          FROM (SELECT *, x - min(x) OVER (PARTITION BY table_name, column_name) AS shifted
                FROM numbers))
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, 'empty' AS alert, 0::DOUBLE AS measure FROM figures WHERE levels = 0
UNION ALL SELECT table_name, column_name, 'constant', 1 FROM figures WHERE levels = 1
UNION ALL SELECT table_name, column_name, 'unique', n FROM figures WHERE levels = n
UNION ALL SELECT table_name, column_name, 'missing', nulls FROM figures WHERE nulls > 0.05
UNION ALL SELECT table_name, column_name, 'zeros', zeros FROM figures WHERE zeros > 0.5
UNION ALL SELECT table_name, column_name, 'skewed', skew FROM figures WHERE abs(skew) > 3
