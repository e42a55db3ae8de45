"""Find exact connected components in candidate groups of any size, without comparing all pairs.

Each group is hash-partitioned into blocks of bounded size. Members are compared within their block
and with a few hub members replicated to every block. This resolves small groups and connects nearly
all of a large group of duplicates. More edges within a group's largest component cannot change the
result, so the second pass only probes with the outliers: the members outside that component. Each
is sent to the blocks where an upper bound on its overlap still allows a match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.llm import arrays
from touchline.llm.shingles import ShingleSets
from touchline.llm.workers import Columns, map_partitions, with_text_columns
from touchline.operators.components import connected_components
from touchline.storage.scratch import Scratch

# The hub members replicated to every block of a group total about 1 / HUB_DIVISOR of a block.
HUB_DIVISOR = 8
# Set sizes are bucketed into logarithmic tiers about 2% wide.
TIERS_PER_LOG = 50
# Graph contraction is most effective when each task processes many edges.
EDGES_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign a `component` to each `member` that appears in `edges` (`a`, `b`)."""
    materialized = scratch.materialize(edges)
    labelled = connected_components(
        materialized.coalesce(1 + materialized.count() // EDGES_PER_TASK)
    )
    return labelled.withColumnRenamed("node", "member")


@dataclass(frozen=True)
class ExactSimilarityJoin:
    """Links texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are compared in blocks bounded by row count and byte size.
    """

    threshold: Fraction
    shingle_words: int
    block_rows: int
    block_bytes: int
    scratch: Scratch

    def components(self, members: DataFrame) -> DataFrame:
        """Assign a `component` to each member that has at least one match.

        `members` must be materialized and include `member`, `group` and `text`.
        """
        blocks = self._dealt(members, ["group"], "block")
        all_blocks = F.sequence(F.lit(0), F.col("shares") - 1)
        is_hub = F.pmod(F.xxhash64("member"), F.col("shares") * HUB_DIVISOR) == 0
        target_block = F.explode(F.when(is_hub, all_blocks).otherwise(F.array("block")))
        first_pass = find_connected_components(
            self._links(blocks.withColumn("block", target_block)), self.scratch
        )

        large_groups = blocks.where("shares > 1").drop("shares")
        if large_groups.isEmpty():
            return first_pass
        component_id = F.coalesce("component", "member")
        labelled = self.scratch.materialize(
            large_groups.join(first_pass, "member", "left").withColumn(
                "own", component_id
            )
        )
        probes = self._dealt(self._guests(labelled), ["group", "block"], "party")
        probe_buckets = self.scratch.materialize(
            probes.select("group", "block", "party").distinct()
        )
        candidates = labelled.join(probe_buckets, ["group", "block"]).unionByName(
            probes, True
        )
        known_edges = first_pass.selectExpr("member AS a", "component AS b")
        return find_connected_components(
            self._links(candidates, "party").union(known_edges), self.scratch
        )

    def _dealt(self, members: DataFrame, keys: list[str], bucket_col: str) -> DataFrame:
        """Hash each key's members into `shares` block-sized buckets, indexed by `bucket_col`."""
        by_rows = f"count(*) / {self.block_rows}"
        by_bytes = f"sum(octet_length(text)) / {self.block_bytes}"
        counts = members.groupBy(*keys).agg(
            *named_exprs(shares=f"ceil(greatest({by_rows}, {by_bytes}))")
        )
        large_keys = self.scratch.materialize(counts.where("shares > 1"))
        bucket = F.pmod(F.xxhash64("member", F.lit(bucket_col)), F.col("shares"))
        return (
            members.join(large_keys, keys, "left")
            .fillna({"shares": 1})
            .withColumn(bucket_col, bucket)
        )

    def _guests(self, members: DataFrame) -> DataFrame:
        """Replicate each outlier and its text to every other `block` that may contain a match.

        Uses prefix filtering: sort an outlier's shingles by ascending frequency within its group.
        If r shingles precede the first one it shares with a candidate, their overlap is at most its
        size minus r. Most outliers differ because of their unique words, so only members that
        contain their rare shingles pass the filter.
        """

        def compute_shingles(texts: pa.Array) -> Columns:
            sets = ShingleSets.of(texts, width)
            return {
                "shingles": arrays.to_list_array(
                    sets.hashes.view(np.int64), sets.offsets
                )
            }

        width = self.shingle_words
        materialize = self.scratch.materialize
        sizes = members.groupBy("group", "own").count()
        largest = materialize(
            sizes.groupBy("group").agg(F.max_by("own", "count").alias("own"))
        )
        outliers = members.join(largest, ["group", "own"], "anti")

        postings = materialize(self._postings(members))
        aggs = named_exprs(
            n="sum(n)", least="min(least)", low="min(low)", high="max(high)"
        )
        shingle_stats = materialize(
            postings.groupBy("group", "shingle", "tier")
            .agg(*aggs)
            .groupBy("group", "shingle")
            .agg(
                *named_exprs(n="sum(n)", tiers="collect_list((tier, least, low, high))")
            )
        )
        shingle_rank = (
            F.row_number().over(Window.partitionBy("member").orderBy("n", "shingle"))
            - 1
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        target_blocks = (
            with_text_columns(
                outliers, "text", compute_shingles, "shingles array<bigint>"
            )
            .selectExpr(
                "member",
                "group",
                "own",
                "block home",
                "shingles",
                "size(shingles) size",
            )
            .withColumn("shingle", F.explode("shingles"))
            .join(shingle_stats, ["group", "shingle"])
            .withColumn("shared", (F.col("size") - shingle_rank).cast("long"))
            .where(f"{denominator} * shared >= {numerator}L * size")
            .select("*", F.inline("tiers"))
            .where("low != own OR high != own")
            .where(
                f"{denominator} * shared >= {numerator} * (size + greatest(least, shared) - shared)"
            )
            .join(
                postings.drop("n", "least", "low", "high"), ["group", "shingle", "tier"]
            )
            .where("block != home")
            .select("member", "block")
            .distinct()
        )
        return materialize(
            outliers.select("member", "group", "text").join(
                materialize(target_blocks), "member"
            )
        )

    def _postings(self, members: DataFrame) -> DataFrame:
        """Compute member count, minimum set size and component range per block, shingle and tier."""
        width = self.shingle_words

        def build_postings(block: pa.Array) -> Columns:
            sets = ShingleSets.of(block.field("text"), width)
            member_idx = arrays.parent_indices(sets.offsets)
            cols = {
                name: block.field(name).take(member_idx)
                for name in ("group", "block", "own")
            }
            cols["shingle"], cols["size"] = (
                sets.hashes.view(np.int64),
                sets.sizes[member_idx],
            )
            cols["tier"] = (TIERS_PER_LOG * np.log(cols["size"])).astype(np.int64)
            aggs = [("size", "count"), ("size", "min"), ("own", "min"), ("own", "max")]
            grouped = pa.table(cols).group_by(keys, use_threads=False).aggregate(aggs)
            return dict(
                zip(output_cols, (column.to_numpy() for column in grouped.columns))
            )

        keys = ["group", "block", "shingle", "tier"]
        output_cols = [*keys, "n", "least", "low", "high"]
        return _apply_per_group(
            members,
            keys[:2],
            ["group", "block", "own", "text"],
            build_postings,
            output_cols,
        )

    def _links(self, candidates: DataFrame, *keys: str) -> DataFrame:
        """Return edges connecting similar members within each batch of one or two blocks."""
        (numerator, denominator), width = (
            self.threshold.as_integer_ratio(),
            self.shingle_words,
        )

        def find_edges(rows: pa.Array) -> Columns:
            sets = ShingleSets.of(rows.field("text"), width)
            ids = rows.field("member").to_numpy()
            overlap = sets.intersections()
            similar = denominator * overlap >= numerator * (
                sets.sizes + sets.sizes[:, None] - overlap
            )
            roots = ids[
                arrays.merge_components(np.arange(len(ids)), *np.nonzero(similar))
            ]
            return {"a": ids[ids != roots], "b": roots[ids != roots]}

        keys = ["group", "block", *keys]
        return _apply_per_group(
            candidates, keys, ["member", "text"], find_edges, ["a", "b"]
        )


def _apply_per_group(
    df: DataFrame,
    keys: list[str],
    input_cols: list[str],
    func: Callable[[pa.Array], Columns],
    output_cols: list[str],
) -> DataFrame:
    """Apply `func` to each key's rows and return bigint `output_cols`. Groups must be small."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            parts = [func(group.values) for group in batch["rows"]]
            yield {
                name: np.concatenate([part[name] for part in parts])
                for name in output_cols
            }

    grouped = df.repartition(*keys).groupBy(*keys)
    collected = grouped.agg(F.collect_list(F.struct(*input_cols)).alias("rows")).select(
        "rows"
    )
    return map_partitions(
        collected, process_batches, ", ".join(f"{name} bigint" for name in output_cols)
    )
