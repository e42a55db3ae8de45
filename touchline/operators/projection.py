"""Row-level data cleansing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import quoted


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using `mapping` (old name to new name), in mapping order."""
    return df.selectExpr(
        *[f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items()]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each column of `defaults` with its default value."""
    fill_exprs = {
        name: F.coalesce(quoted(name), F.lit(value)) for name, value in defaults.items()
    }
    return df.withColumns(fill_exprs)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. The filter is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
