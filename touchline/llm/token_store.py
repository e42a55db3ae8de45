"""Token ids stored as Parquet list columns, laid out to minimise I/O for small reads.

A store is a directory with two Parquet tables. `documents` has one file per shard, sorted by
`doc_id`, with `doc_id`, `shard`, `shard_start`, `n_tokens` and `ids`. `shards` holds each shard's
global token offset, `first_token`. It is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import to_list_array
from touchline.llm.columns import sanitise_text
from touchline.llm.tokenizing import json_encoder, read_tokenizer_json
from touchline.llm.workers import Columns, map_partitions, text_batches

DOCUMENT_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)
SHARD_SCHEMA = "shard int, first_token bigint, shard_tokens bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Document ids and offsets are ascending and always delta-encoded.

    `encoding` applies to the token ids: `dictionary` or `delta`. Statistics let a reader skip row
    groups, and the page index lets it skip pages within a row group.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 512
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
        }


class TokenStore:
    """Reads and writes the tokenised corpus at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.documents_path = f"{path}/documents"
        self.shards_path = f"{path}/shards"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
        shards: int | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "TokenStore":
        """Tokenise `docs`, append `eos_id` to each, and write them. The store must not exist yet.

        If `shards` is omitted, Spark picks the shard count by data size. A null or empty text
        yields only `eos_id`. Null ids sort first, rows that share an id are ordered by text hash,
        and duplicate rows are preserved. Other columns are ignored.
        """
        tokenizer_json = read_tokenizer_json(tokenizer_path)

        def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            shard_offset = 0
            for batch in text_batches(batches):
                ids, offsets = json_encoder(tokenizer_json).encode(
                    batch["text"], eos_id
                )
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), TaskContext.get().partitionId()),
                    "shard_start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
                shard_offset += len(ids)

        # Sort before tokenising, as the token ids are larger than the texts. Including the input
        # partition in the sort key lets duplicate rows spread across shards.
        sort_cols = ["doc_id", "text_hash", "origin"]
        texts = docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            sanitise_text(text_col).alias("text"),
            F.xxhash64(text_col).alias("text_hash"),
            F.spark_partition_id().alias("origin"),
        )
        sorted_texts = texts.repartitionByRange(
            *([shards] if shards else []), *sort_cols
        )
        sorted_texts = sorted_texts.sortWithinPartitions(*sort_cols).select(
            "doc_id", "text"
        )
        writer = map_partitions(sorted_texts, tokenise, DOCUMENT_SCHEMA).write
        writer.options(**layout.options()).parquet(self.documents_path)

        shard_sizes = (
            self._stored().groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        first_token = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_sizes.withColumn("first_token", first_token).write.parquet(
            self.shards_path
        )
        return self

    def documents(self) -> DataFrame:
        """Read the documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        Filtering on `doc_id` skips files, row groups and pages. Omit `ids` to avoid reading tokens.
        """
        return self._placed(self._stored())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the `documents` rows that overlap token offsets [start, stop), trimmed to fit."""
        shard_end = F.col("first_token") + F.col("shard_tokens")
        shards_in_range = self._shards().where(
            (F.col("first_token") < stop) & (shard_end > start)
        )
        shard_info = F.struct("shard", "first_token")
        first, last = shards_in_range.agg(F.min(shard_info), F.max(shard_info)).first()
        if first is None or start >= stop:
            return self.documents().limit(0)

        # Filter on the stored, sorted columns so that predicate pushdown can use the page index.
        shard = F.col("shard")
        shard_start = F.col("shard_start")
        at_or_before_start = (shard == first.shard) & (
            shard_start <= start - first.first_token
        )
        lower_bound = (
            self._stored().where(at_or_before_start).agg(F.max(shard_start)).first()[0]
            or 0
        )
        docs = self._stored().where(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (shard_start >= lower_bound))
            & ((shard < last.shard) | (shard_start < stop - last.first_token))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return self._placed(docs).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(DOCUMENT_SCHEMA).parquet(self.documents_path)

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.shards_path)

    def _placed(self, docs: DataFrame) -> DataFrame:
        # The shard table is safe to broadcast: it has one small row per output partition.
        return docs.join(F.broadcast(self._shards()), "shard").selectExpr(
            "doc_id", "first_token + shard_start AS start", "n_tokens", "ids"
        )
