WITH columns(name) AS (VALUES ('country_of_citizenship'), ('foot'), ('position'), ('sub_position')),
     pairs AS (SELECT [a.name, b.name] AS pair FROM columns a JOIN columns b ON a.name < b.name),
     points AS (
         SELECT pair, to_json(raw_players) ->> pair[1] AS a, to_json(raw_players) ->> pair[2] AS b
         FROM pairs, raw_players WHERE a IS NOT NULL AND b IS NOT NULL
     ),
     grid AS (
         SELECT pair, a, b, n, ifnull(seen, 0) AS observed, rows_a * rows_b / n AS expected
         FROM (SELECT pair, count(*) AS n FROM points GROUP BY ALL)
         JOIN (SELECT pair, a, count(*) AS rows_a FROM points GROUP BY ALL) USING (pair)
         JOIN (SELECT pair, b, count(*) AS rows_b FROM points GROUP BY ALL) USING (pair)
         LEFT JOIN (SELECT *, count(*) AS seen FROM points GROUP BY ALL) USING (pair, a, b)
     )
SELECT pair[1] AS column_a, pair[2] AS column_b, ifnull(max(n), 0) AS pair_count,
       count(DISTINCT a) AS levels_a, count(DISTINCT b) AS levels_b,
       if(least(levels_a, levels_b) > 1, sum((observed - expected) ** 2 / expected), NULL)
           AS chi_square,
       sqrt(chi_square / pair_count / (least(levels_a, levels_b) - 1)) AS cramers_v
FROM pairs LEFT JOIN grid USING (pair)
GROUP BY pair
