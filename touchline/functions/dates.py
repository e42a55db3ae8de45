"""Column expressions for ages, date keys and season labels."""

from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

YearCountMode = Literal["boundaries", "completed"]


def cast_date(value: Column | str) -> Column:
    """Cast a date, timestamp or ISO string to a date."""
    return F.to_date(value)


def years_between(
    start: Column | str, end: Column | str, mode: YearCountMode = "boundaries"
) -> Column:
    """Count calendar year boundaries from `start` to `end`, or full years in `completed` mode."""
    if mode == "boundaries":
        return (F.year(end) - F.year(start)).cast("long")
    if mode == "completed":
        return F.timestamp_diff("YEAR", start, end)
    raise ValueError(f"unknown way to count years: {mode!r}")


def age_as_of(
    birth_date: Column | str,
    as_of: date | None = None,
    mode: YearCountMode = "boundaries",
) -> Column:
    """Return the age in years on `as_of`, which defaults to the current date."""
    return years_between(birth_date, F.lit(as_of) if as_of else F.current_date(), mode)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to the yyyyMMdd integer key of the date dimension."""
    return (
        F.year(date_col).cast("long") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def season_label(date_col: Column | str, start_month: int = 6) -> Column:
    """Return a date's season label, such as `2023/2024`. Seasons start in `start_month`."""
    start_year = F.year(F.add_months(date_col, 1 - start_month))
    return F.concat(
        start_year.cast("string"), F.lit("/"), (start_year + 1).cast("string")
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def epoch_micros(timestamp_col: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    return F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp_col
    )
