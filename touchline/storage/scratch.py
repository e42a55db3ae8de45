"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written here rather than cached, so they survive executor loss and Spark
has accurate size statistics when choosing a join strategy.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique temporary folder under the shared checkpoint folder.

    It is deleted when the application ends or, if used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Location(
            spark, f"{get_shared_folder(spark)}/touchline-{uuid4().hex}"
        )
        self._latest_step: Location | None = None
        self._folder.make_folder()
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique, unused path inside the scratch folder."""
        return f"{self._folder.path}/{uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to scratch space and read it back, truncating its lineage."""
        return self._store(df, self.new_path())

    def advance(
        self, df: DataFrame, bucket_col: str | None = None, num_buckets: int = 1
    ) -> DataFrame:
        """Materialize the next state of an iteration and delete the previous one.

        If `bucket_col` is given, the state is bucketed as with `in_buckets`.
        """
        previous_step, self._latest_step = self._latest_step, self._folder / uuid4().hex
        if bucket_col:
            state_df = self._store_buckets(
                df, bucket_col, num_buckets, self._latest_step.path
            )
        else:
            state_df = self._store(df, self._latest_step.path)
        if previous_step:
            previous_step.file_system.delete(previous_step.hadoop_path, True)
        return state_df

    def bucketed(self, df: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
        """Write `df` in buckets, so joins and aggregations on `bucket_col` avoid a shuffle."""
        return self.in_buckets(
            df.repartition(num_buckets, bucket_col), bucket_col, num_buckets
        )

    def in_buckets(self, df: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
        """Write `df` in buckets without repartitioning. Use when each task holds few buckets."""
        return self._store_buckets(df, bucket_col, num_buckets, self.new_path())

    def _store_buckets(
        self, df: DataFrame, bucket_col: str, num_buckets: int, path: str
    ) -> DataFrame:
        """Write via a short-lived table, as Spark keeps bucketing metadata only in its catalog."""
        spark = self._folder.spark
        table_name = f"touchline_{uuid4().hex}"
        df.write.bucketBy(num_buckets, bucket_col).saveAsTable(
            table_name, "parquet", path=path
        )
        bucketed_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self._folder.spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path, deleted at application exit. Jobs use it as their default output."""
    return Scratch(spark).new_path()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in scratch space for the lifetime of the application."""
    return Scratch(df.sparkSession).materialize(df)
