"""Test that approximate profiles match exact results within their error bounds."""

import pytest

from tests.support import collect_sorted_rows, run_sql
from touchline.expected import expand_sql, expected_sql
from touchline.profiling import sketches


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_distinct_estimates(spark, folder):
    expected = run_sql(folder, expected_sql("profile_columns")).fetchall()
    assert collect_sorted_rows(sketches.approx_column_distincts(spark, folder)) == [
        (table, column, row_count - null_count, approx_count(distinct_count))
        for table, column, _, row_count, null_count, distinct_count, _ in sorted(
            expected
        )
    ]


def test_quantile_estimates(spark, folder):
    groups = run_sql(
        folder,
        """SELECT year(date), ifnull(position, 'Missing'), list(market_value_in_eur)
           FROM raw_player_valuations LEFT JOIN raw_players USING (player_id)
           WHERE date IS NOT NULL AND market_value_in_eur IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    actual = collect_sorted_rows(sketches.approx_value_quantiles(spark, folder))
    for row, (year, position, values) in zip(actual, sorted(groups), strict=True):
        assert row[:3] == (year, position, len(values))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_frequent_keys(spark, folder):
    exact_counts = run_sql(
        folder,
        expand_sql(
            """SELECT column_name, value, count(*), (SELECT count(*) FROM raw_appearances)
                  FROM {{raw_cells}} WHERE table_name = 'raw_appearances' AND value IS NOT NULL
                  GROUP BY ALL"""
        ),
    ).fetchall()
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.approx_frequent_keys(spark, folder))
    }
    for column, value, count, row_count in exact_counts:
        if (column, value) in estimates:
            assert count >= 0.005 * row_count
            assert estimates.pop((column, value)) == (
                pytest.approx(count, abs=0.005 * row_count),
                row_count,
            )
        else:
            assert column not in sketches.KEY_COLUMNS or count < 0.01 * row_count
    assert not estimates


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    result_df = sketches.estimate_frequent_values({"t": keys_df}, 0.01)
    assert collect_sorted_rows(result_df, "value_text", "count_estimate") == [
        ("-1", pytest.approx(5_000, abs=1_000))
    ]


def test_player_rollup(spark, folder):
    expected = run_sql(
        folder,
        """SELECT ['competition_year', 'competition', 'year', 'all']
                      [1 + grouping(competition_id, year(date))],
                  competition_id, year(date), count(*), count(DISTINCT player_id)
           FROM raw_appearances WHERE player_id || competition_id || date IS NOT NULL
           GROUP BY CUBE (competition_id, year(date)) HAVING count(*) > 0 ORDER BY ALL""",
    ).fetchall()
    assert collect_sorted_rows(sketches.approx_players_rollup(spark, folder)) == [
        (*row[:-1], approx_count(row[-1])) for row in expected
    ]
