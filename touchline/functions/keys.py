"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.frames import quoted

# Null placeholder and separator used when concatenating key columns.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key_sql(*columns: str) -> str:
    """Return the SQL expression for `surrogate_key`."""
    parts = ", ".join(
        f"coalesce(string({quoted(name)}), '{NULL_MARKER}')" for name in columns
    )
    return f"md5(concat_ws('{SEPARATOR}', {parts}))"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 of the concatenated columns. Deterministic and never null."""
    return F.expr(surrogate_key_sql(*columns))
