import pyarrow as pa
import pytest

from tests.llm.corpus import documents
from tests.support import collect_sorted_rows
from touchline.llm.workers import map_partitions, task_memory, with_text_columns


def test_batch_functions_use_system_memory_pool(spark):
    def get_pool_backend(batch) -> dict:
        return {"pool": [pa.default_memory_pool().backend_name] * len(batch)}

    docs = documents(spark, [(1, "one"), (2, None)])
    by_text_df = with_text_columns(docs, "text", get_pool_backend, "pool string")
    by_partition_df = map_partitions(
        docs, lambda batches: map(get_pool_backend, batches), "pool string"
    )
    assert (
        collect_sorted_rows(by_text_df, "pool")
        == collect_sorted_rows(by_partition_df)
        == [("system",)] * 2
    )


def test_task_memory_restores_default_pool_on_failure():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(ValueError), task_memory():
        task_array = pa.array(range(100_000))
        raise ValueError
    assert pa.default_memory_pool().backend_name == original_backend
    assert task_array.to_pylist() == list(range(100_000))
