"""Column expressions shared by the text operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitise_text(column: str) -> Column:
    """Make text safe for Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(column))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression inside a higher-order function for every array element, which
    makes processing quadratic in the text length. A lambda variable only needs a lookup.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum an array's elements as the SQL type `data_type`."""
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda total, value: total + value
    )


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters and projections do not recompute it."""
    return F.explode(F.array(value))
