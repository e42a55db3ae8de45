WITH RECURSIVE
    verdicts AS (
        SELECT table_name AS node, count_if(status = 'fail')::BIGINT AS failed
        FROM {{run_quality_suite}} GROUP BY ALL
    ),
    edges AS (SELECT model, unnest(parents) AS node FROM {{model_parents}}),
    skipped(node) AS (
        SELECT model FROM edges JOIN verdicts USING (node) WHERE failed > 0
        UNION
        SELECT model FROM edges JOIN skipped USING (node)
    ),
    sizes(node, size) AS (
        SELECT table_name, row_count FROM {{raw_loads}}
        UNION ALL SELECT model, row_count FROM {{build_warehouse}}
    )
SELECT node, if(failed > 0, 'failed', 'passed') AS status, failed AS failed_tests, size AS row_count
FROM verdicts JOIN sizes USING (node) ANTI JOIN skipped USING (node)
UNION ALL
SELECT node, 'skipped', NULL, NULL FROM skipped
