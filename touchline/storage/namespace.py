"""A folder of tables with arbitrary names and schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.storage.files import Location
from touchline.storage.table import Table

_RETIRED = "_retired"


class Namespace(Mapping[str, DataFrame]):
    """A mapping of the tables in `folder`, keyed by name.

    Each name resolves to the latest commit at `<folder>/<name>`, falling back to plain Parquet at
    `<folder>/<name>.parquet` if there are no commits. Names that start with `_` or `.` are not
    listed as tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return self.plain_path(str(name)) is not None or self.table(str(name)).exists()

    def __iter__(self) -> Iterator[str]:
        names = {
            entry.removesuffix(".parquet")
            for entry in self.folder.names()
            if entry[0] not in "_."
        }
        return iter([name for name in sorted(names) if name in self])

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def table(self, name: str) -> Table:
        """Return the `Table` handle used to write to the named table."""
        return Table(self.spark, f"{self.folder.path}/{name}")

    def plain_path(self, name: str) -> str | None:
        """Return the plain Parquet path, or None if it is missing or the table has commits."""
        location = self.folder / f"{name}.parquet"
        return (
            location.path
            if location.exists() and not self.table(name).current().number
            else None
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. Pass `schema` to skip schema inference for plain Parquet."""
        if (path := self.plain_path(name)) is None:
            return self.table(name).read()
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )

    def successor(self) -> str | None:
        """Return the namespace that replaced this one, or None if it has not been retired."""
        marker = self.folder / _RETIRED
        return marker.read_text() if marker.exists() else None

    def retire(self, successor: str) -> None:
        """Mark this empty namespace as retired, so retention cleanup can delete its folder."""
        if len(self):
            raise FileExistsError(f"{self.folder.path} still holds {', '.join(self)}")
        if self.successor() is None:
            (self.folder / _RETIRED).create_text(successor)
