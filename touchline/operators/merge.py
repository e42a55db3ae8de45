"""Incremental filtering, change detection and upserts."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from touchline.frames import aggregate_as_literal, named_exprs, quoted, union_all
from touchline.operators.joins import join_null_safe

_LOSSLESS_STRING_CAST_TYPES = (IntegralType, StringType, DateType)


def filter_after_high_water_mark(
    source: DataFrame,
    target: DataFrame,
    source_time: str,
    target_time: str,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return source rows strictly after the target's high-water mark, or all rows if it has none.

    `lookback` lowers the mark to capture late-arriving rows. The mark is inlined into the plan as
    a literal, so the scan skips the files and row groups of earlier loads.
    """
    high_water_mark = aggregate_as_literal(target, F.max(target_time) - lookback)
    return source.where(
        high_water_mark.isNull() | (F.col(source_time) > high_water_mark)
    )


def merge_upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `target`, replacing all target rows that match on `keys`.

    Key matching is null-safe. Columns present on only one side are kept, and are null in rows
    from the other side. `Table.merge` is the equivalent for a stored table.
    """
    return union_all(
        [join_null_safe(target, updates.select(*keys), keys, "left_anti"), updates]
    )


def key_bounds(keys: Sequence[str]) -> list[Column]:
    """Build the aggregates for `within_bounds`: row count (`rows`) and min/max per key column."""
    bound_exprs = {
        f"{agg}_{i}": f"string({agg}({quoted(name)}))"
        for i, name in enumerate(keys)
        for agg in ("min", "max")
    }
    return named_exprs(rows="count(*)", **bound_exprs)


def within_bounds(key_schema: StructType, bounds: Mapping[str, object]) -> Column:
    """Build a data-skipping predicate from literals that matches every key within `key_bounds`."""
    predicate = F.lit(True)
    for i, field in enumerate(key_schema):
        if (
            isinstance(field.dataType, _LOSSLESS_STRING_CAST_TYPES)
            and f"min_{i}" in bounds
        ):
            min_max = (
                F.lit(bounds[f"{agg}_{i}"]).cast(field.dataType)
                for agg in ("min", "max")
            )
            predicate &= F.isnull(quoted(field.name)) | F.col(
                quoted(field.name)
            ).between(*min_max)
    return predicate


def drop_stale_updates(
    updates: DataFrame, target: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Drop updates whose key already exists in `target` with a greater `version_col`."""
    latest_versions = target.groupBy(*keys).agg(
        F.max(version_col).alias("_stored_version")
    )
    joined_df = join_null_safe(updates, latest_versions, keys, "left")
    is_current = f"(_stored_version > {quoted(version_col)}) IS NOT TRUE"
    return joined_df.where(is_current).drop("_stored_version")


def widen_schema(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Never drop columns, and reject type changes."""
    types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        incoming_type = field.dataType.simpleString()
        if types.get(field.name, incoming_type) != incoming_type:
            raise TypeError(
                f"{field.name} is stored as {types[field.name]}, not {incoming_type}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in types)]
    )


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two versions of a table with a unique, non-null key.

    The result has the key columns, the full rows as the structs `old` and `new`, and
    `change_type`: `insert`, `update` or `delete`. Row comparison is null-safe.
    """
    row_struct = f"struct({', '.join(map(quoted, new_df.columns))})"
    before_df = old_df.selectExpr(*map(quoted, keys), f"{row_struct} AS old")
    after_df = new_df.selectExpr(*map(quoted, keys), f"{row_struct} AS new")
    change = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    changed_df = before_df.join(after_df, list(keys), "full").where("NOT (old <=> new)")
    return changed_df.withColumn("change_type", F.expr(change))


def row_hash_sql(columns: Sequence[str]) -> str:
    """Build SQL for a 64-bit hash of `columns` and their null flags, widened for safe summing."""
    hash_args = ", ".join(f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)
    return f"xxhash64({hash_args})::decimal(28,0)"


def compare_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's `change_type` between two versions of a table, including `none`.

    Duplicate keys are allowed. Only the key and a sum of 64-bit row hashes are shuffled,
    regardless of row width.
    """
    hashes = union_all(
        df.selectExpr(*map(quoted, keys), f"{row_hash_sql(new_df.columns)} AS {side}")
        for side, df in {"_old": old_df, "_new": new_df}.items()
    )
    change = """
        CASE WHEN sum(_old) IS NULL THEN 'insert' WHEN sum(_new) IS NULL THEN 'delete'
             WHEN sum(_old) = sum(_new) THEN 'none' ELSE 'update' END
    """
    return hashes.groupBy(*keys).agg(F.expr(change).alias("change_type"))
