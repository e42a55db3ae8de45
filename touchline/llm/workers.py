"""Helpers for running batch functions in the executors' Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import touchline
from touchline.frames import as_schema
from touchline.llm.arrays import text_slices
from touchline.llm.columns import sanitise_text, with_struct_fields
from touchline.storage.files import Location
from touchline.storage.scratch import new_scratch_path

# Result columns by name: Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_shipped_apps: set[str] = set()
_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    Executors hold several copies of each batch off-heap, where memory is limited.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so it only needs to be installed on the driver."""
    sc = spark.sparkContext
    package_dir = Path(touchline.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_apps or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        target = Location(spark, f"{new_scratch_path(spark)}.zip")
        stream = target.file_system.create(target.hadoop_path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(target.absolute())
        _shipped_apps.add(sc.applicationId)


@contextmanager
def task_memory() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release unused memory on exit.

    Otherwise each of the two allocators would retain its peak memory across a worker's tasks.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        # PyArrow's release_unused() only affects the default pool, whichever pool it is called on.
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def with_text_columns(
    docs: DataFrame, text_col: str, batch_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to batches of non-null text.

    Only the text column is sent to Python; all other columns stay in the JVM.
    """
    prepare_workers(docs.sparkSession)
    spark_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            for texts in batches:
                for row_slice in text_slices(texts):
                    yield _record_batch(
                        batch_fn(texts[row_slice]), arrow_schema
                    ).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a downstream filter.
    return with_struct_fields(
        docs, process_texts.asNondeterministic()(sanitise_text(text_col))
    )


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to any number of output batches matching `schema`."""
    prepare_workers(df.sparkSession)
    spark_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with task_memory():
            for columns in partition_fn(batches):
                yield _record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the `text` column in each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]
