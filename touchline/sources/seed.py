"""Seeds: small static tables stored as CSV so they are easy to read and edit by hand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.storage.files import Location


def write_seed(df: DataFrame, path: str) -> None:
    """Write `df` as CSV with a header, unless the seed already exists."""
    Location(df.sparkSession, path).write_once(
        df.write.options(header=True, escape='"').csv
    )


def load_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a seed with an explicit schema, failing on a mismatched header or malformed value."""
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
