from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from touchline.frames import local_frame
from touchline.functions import csv_text, dates, numbers
from touchline.functions.keys import NULL_MARKER, surrogate_key


def evaluate(spark, expression, schema: str, *rows) -> list:
    inputs = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in local_frame(spark, inputs, schema).select(expression).collect()
    ]


def test_surrogate_key_encodes_nulls_and_dates_as_strings(spark):
    keys = evaluate(
        spark, surrogate_key("a", "b"), "a bigint, b date", (None, date(2024, 3, 5))
    )
    assert keys == [md5(f"{NULL_MARKER}-2024-03-05".encode()).hexdigest()]


@pytest.mark.parametrize(
    ("mode", "expected"), [("boundaries", [1, 21]), ("completed", [0, 21])]
)
def test_years_between(spark, mode, expected):
    birth_date = date(2000, 12, 31)
    date_ranges = [(birth_date, date(2001, 1, 1)), (birth_date, date(2021, 12, 31))]
    assert (
        evaluate(
            spark, dates.years_between("a", "b", mode), "a date, b date", *date_ranges
        )
        == expected
    )


def test_season_starts_in_june(spark):
    labels = evaluate(
        spark, dates.season_label("d"), "d date", date(2024, 5, 31), date(2024, 6, 1)
    )
    assert labels == ["2023/2024", "2024/2025"]


def test_date_key(spark):
    keys = evaluate(spark, dates.date_key("d"), "d date", date(2024, 3, 15), None)
    assert keys == [20240315, None]


def test_ratios_round_half_away_from_zero(spark):
    ratio = numbers.rounded_ratio(F.col("a"), F.col("b"), scale=1, per=90)
    actual = evaluate(
        spark, ratio, "a bigint, b bigint", (1, 200), (-1, 200), (1, 0), (None, 5)
    )
    assert actual == [Decimal("0.5"), Decimal("-0.5"), None, None]


def test_parses_euro_amounts(spark):
    amounts = {
        "+€2.05m": 2_050_000,
        "€-450k": -450_000,
        "+-0": 0,
        "€7": 7,
        "-": None,
        "€1M": None,
    }
    parsed = evaluate(spark, numbers.parse_euros(F.col("t")), "t string", *amounts)
    assert parsed == list(amounts.values())


def reference_split_fields(line: str) -> list[str] | None:
    fields, start = [], 0
    while start <= len(line):
        if not line.startswith('"', start):
            end = (line + ",").index(",", start)
            fields.append(line[start:end])
        else:
            end = line.find('"', start + 1)
            while end > 0 and line.startswith('""', end):
                end = line.find('"', end + 2)
            if end < 0 or line[end + 1 : end + 2] not in ("", ","):
                return None
            fields.append(line[start + 1 : end].replace('""', '"'))
            end += 1
        start = end + 1
    return fields


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [""]
    for _ in range(7):
        lines = ["", *(line + character for line in lines for character in 'é,"')]
    actual = evaluate(
        spark, F.expr(csv_text.split_fields("line")), "line string", *lines
    )
    assert actual == [reference_split_fields(line) for line in lines]


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a,"b' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    actual = evaluate(spark, F.expr(csv_text.split_fields("line")), "line string", line)
    assert actual == [["1", text]]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["5", None, "-007"], "bigint"),
        (["5", "0.25"], "decimal(18,2)"),
        (["12345678901234567", "0.5"], "string"),
        (["9223372036854775808"], "string"),
        (["2024-02-29"], "date"),
        (["2023-02-29"], "string"),
        (["2024-02-29 23:59:59"], "timestamp"),
        (["2024-02-29 23:59:59", "2024-02-29"], "string"),
        (["TRUE", "false"], "boolean"),
        ([" 5"], "string"),
        ([None], "string"),
    ],
)
def test_infers_narrowest_type(spark, values, expected):
    df = local_frame(spark, [(value,) for value in values], "value string")
    assert collect_sorted_rows(
        df.selectExpr(csv_text.infer_narrowest_type("value"))
    ) == [(expected,)]
