"""Data quality check types. Each check selects its failing records and passes if there are none."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import quoted
from touchline.operators.frequencies import find_duplicate_candidates
from touchline.operators.joins import lookup
from touchline.operators.projection import filter_not_null
from touchline.sources.raw import Tables


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a table."""

    name: ClassVar[str]
    table: str
    column: str

    @abstractmethod
    def offenders(self, tables: Tables) -> DataFrame:
        """Return one row per failure."""

    def _value_counts(self, tables: Tables) -> DataFrame:
        non_null_rows = filter_not_null(tables[self.table], [self.column])
        return non_null_rows.groupBy(self.column).agg(F.count("*").alias("row_count"))


class RowCheck(Check):
    """Base class for checks that evaluate each row independently."""

    @property
    @abstractmethod
    def violation(self) -> str:
        """The SQL predicate that matches failing rows."""

    def offenders(self, tables):
        return tables[self.table].where(self.violation)


class NotNull(RowCheck):
    """Fails for each row where the column is null."""

    name = "not_null"

    @property
    def violation(self):
        return f"{quoted(self.column)} IS NULL"


@dataclass(frozen=True)
class NonNegative(RowCheck):
    """Fails for each row where any of the `measures` is negative."""

    name = "non_negative"
    measures: tuple[str, ...]

    @property
    def violation(self):
        return " OR ".join(f"{quoted(name)} < 0" for name in self.measures)


class Unique(Check):
    """Fails for each value that occurs more than once. Nulls are ignored."""

    name = "unique"

    def offenders(self, tables):
        candidates = find_duplicate_candidates(
            tables[self.table].select(self.column), [self.column]
        )
        return self._value_counts({self.table: candidates}).where("row_count > 1")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails for each distinct string with no exact match in `values`. Nulls are ignored."""

    name = "accepted_values"
    values: tuple[str, ...]

    def offenders(self, tables):
        return self._value_counts(tables).where(~F.col(self.column).isin(*self.values))


@dataclass(frozen=True)
class Relationship(Check):
    """Fails for each row whose foreign key is not in `parent_column` of `parent`. Nulls are ignored."""

    name = "relationship"
    parent: str
    parent_column: str

    def offenders(self, tables):
        child_rows = filter_not_null(tables[self.table], [self.column])
        parent_keys = tables[self.parent].select(self.parent_column)
        return lookup(
            child_rows, parent_keys, {self.column: self.parent_column}, "left_anti"
        )
