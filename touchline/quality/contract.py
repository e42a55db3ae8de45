"""Schema contracts: a DataFrame must have exactly the declared columns and types to be published."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class ContractViolation(NamedTuple):
    """A column that is `missing`, `extra` or `mistyped`."""

    column_name: str
    finding: str
    declared_type: str | None
    actual_type: str | None


class ContractError(ValueError):
    """Raised when a DataFrame violates its schema contract."""


def check_contract(df: DataFrame, contract: StructType) -> list[ContractViolation]:
    """Return the contract violations in `df`. Columns match by name, ignoring order and nullability."""
    declared = {column.name: column.dataType.simpleString() for column in contract}
    actual = dict(df.dtypes)
    violations = []
    for name in declared | actual:
        if declared.get(name) != actual.get(name):
            kind = (
                "missing"
                if name not in actual
                else "mistyped" if name in declared else "extra"
            )
            violations.append(
                ContractViolation(name, kind, declared.get(name), actual.get(name))
            )
    return violations


def enforce_contract(df: DataFrame, contract: StructType, table_name: str) -> DataFrame:
    """Return `df` with the contract's column order and descriptions, or raise `ContractError`."""
    violations = check_contract(df, contract)
    if violations:
        details = "; ".join(
            f"{violation.column_name} is {violation.finding}"
            for violation in violations
        )
        raise ContractError(f"{table_name} breaks its contract: {details}")
    return df.to(contract)
