"""Generate candidate groups of similar sets using chosen-path trees.

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
node samples a few MinHash functions and assigns each of its sets to one child per function, keyed
by the set's MinHash token. Similar sets tend to collide, while dissimilar sets separate quickly.
Small nodes are compared pairwise on sketches. All trees are built at once, one level per Spark pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs, union_all
from touchline.llm import arrays
from touchline.llm.exact_links import find_connected_components
from touchline.llm.shingles import ShingleSets
from touchline.llm.workers import Columns, map_partitions
from touchline.storage.scratch import Scratch

TOKENS = 192
# Expected number of a node's children in which two sets at the threshold collide. Above 1, their
# collision probability stays bounded away from zero at any tree depth.
GROWTH = 1.125
# A large node is dense if its mean similarity reaches this fraction of the threshold.
DENSE_NODE_FRACTION = 2 / 3
DENSITY_TOKENS = 48
MEMBERS_PER_STEP = 32_768
SKETCH_SCHEMA = "roots array<bigint>, sketch binary"


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that two sets with similarity `threshold` collide with probability `recall`.

    Recall is higher for more similar sets. Nodes of up to `leaf_size` sets are compared pairwise.
    """

    threshold: float = 0.75
    recall: float = 0.9999
    leaf_size: int = 256

    def __post_init__(self):
        if not (
            0.3 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 1
        ):
            raise ValueError(
                "give a threshold from 0.3 to 1, a recall below 1 and leaves above 1"
            )
        if self.trees * self.picks > TOKENS:
            raise ValueError("this recall needs more hash functions than there are")

    @property
    def picks(self) -> float:
        """Average number of hash functions sampled per node."""
        return GROWTH / self.threshold

    @property
    def trees(self) -> int:
        """Number of trees needed for the target recall, given one tree's miss rate at any depth."""
        int_picks = int(self.picks)
        frac_picks = self.picks % 1
        miss_prob = 0.0
        for _ in range(500):
            child_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = child_miss_prob**int_picks * (
                1 - frac_picks + frac_picks * child_miss_prob
            )
        return (
            math.ceil(math.log(0.99 * (1 - self.recall), miss_prob)) if miss_prob else 1
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching sketch bytes for a pair. Uses up to 1% of the false-negative budget."""
        match_prob = self.threshold
        binomial_cdf = accumulate(
            math.comb(TOKENS, k) * match_prob**k * (1 - match_prob) ** (TOKENS - k)
            for k in range(TOKENS)
        )
        return sum(prob <= 0.01 * (1 - self.recall) for prob in binomial_cdf)

    def sketch(self, sets: ShingleSets) -> Columns:
        """Compute each set's first-level node IDs (`roots`) and a `sketch` of one byte per token."""
        tokens = sets.minwise_tokens(TOKENS)
        n_roots = math.ceil(self.trees * self.picks)
        roots = tokens[:, :n_roots].astype(np.int64).ravel()
        return {
            "roots": arrays.to_list_array(roots, np.arange(len(tokens) + 1) * n_roots),
            "sketch": [row.tobytes() for row in tokens.astype(np.uint8)],
        }

    def candidate_groups(self, sets: DataFrame) -> DataFrame:
        """Assign a `group` to each `member` that has at least one candidate match.

        `sets` must be materialized and include `roots` and `sketch`. Branching cannot split a large
        node whose members are mostly similar, so such a dense node becomes a single group. Nodes
        larger than `leaf_size` are never collected into one task.
        """
        with Scratch(sets.sparkSession) as scratch:
            roots = sets.select("member", F.explode("roots").alias("node"))
            sizes = scratch.materialize(
                roots.groupBy("node").count().where("count > 1")
            )
            # Most sets have no first-level collisions, so drop them before joining the sketches.
            colliding = roots.join(sizes, "node").join(
                sets.select("member", "sketch"), "member"
            )
            level, leaves, edges = scratch.materialize(colliding), [], []
            frontier = level.where(F.col("count") > self.leaf_size)
            while not (
                large_nodes := scratch.materialize(self._large_nodes(frontier))
            ).isEmpty():
                joined = level.join(large_nodes, "node", "left")
                leaves.append(joined.where("anchor IS NULL"))
                edges.append(
                    joined.where("is_crowd").selectExpr("member AS a", "anchor AS b")
                )
                level = frontier = scratch.materialize(
                    self._children(joined.where("NOT is_crowd"))
                )
            edges.append(self._alike_in_leaves(union_all([*leaves, level])))
            groups = find_connected_components(union_all(edges).distinct(), scratch)
            return groups.withColumnRenamed("component", "group")

    def _large_nodes(self, members: DataFrame) -> DataFrame:
        """Return nodes above `leaf_size`, with an `anchor` member and a density flag (`is_crowd`).

        The squared mean of a random sign per token estimates the mean pairwise similarity.
        """
        sum_sq = " + ".join(
            f"pow(sum(crc32(substring(sketch, {TOKENS - i}, 1)) % 2 * 2 - 1) / count(*), 2)"
            for i in range(DENSITY_TOKENS)
        )
        is_dense = (
            f"({sum_sq}) / {DENSITY_TOKENS} >= {DENSE_NODE_FRACTION * self.threshold}"
        )
        return (
            members.groupBy("node")
            .agg(*named_exprs(size="count(*)", anchor="min(member)", is_crowd=is_dense))
            .where(F.col("size") > self.leaf_size)
        )

    def _children(self, members: DataFrame) -> DataFrame:
        picks = f"int({self.picks} + pmod(xxhash64(node), 1024) / 1024)"
        token = f"substring(sketch, 1 + int(pmod(xxhash64(node, pick), {TOKENS})), 1)"
        return members.withColumn(
            "pick", F.explode(F.expr(f"sequence(1, {picks})"))
        ).selectExpr("member", f"xxhash64(node, pick, {token}) AS node", "sketch")

    def _alike_in_leaves(self, leaves: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) spanning the components formed by sketch matches within leaves."""
        min_agreement = self.min_agreement

        def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for nodes in (batch["members"] for batch in batches):
                for chunk in arrays.bounded_slices(
                    arrays.flatten_lists(nodes)[1], MEMBERS_PER_STEP
                ):
                    yield _spanning_edges(nodes[chunk], min_agreement)

        nodes = leaves.repartition("node").groupBy("node")
        node_members = nodes.agg(*named_exprs(members="collect_list((member, sketch))"))
        node_members = node_members.where("size(members) > 1").select("members")
        return map_partitions(node_members, compare_sketches, "a bigint, b bigint")


def _spanning_edges(nodes: pa.Array, min_agreement: int) -> Columns:
    """Compare the members of each node pairwise, skipping pairs that are already connected."""
    rows, offsets = arrays.flatten_lists(nodes)
    members, member_idx = np.unique(
        rows.field("member").to_numpy(), return_inverse=True
    )
    sketches = arrays.to_byte_buffers(rows.field("sketch"))[0].reshape(-1, TOKENS)
    node_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = np.arange(len(members))
    left = np.arange(len(rows))
    for gap in count(1):
        left = left[left + gap < node_ends[left]]
        if not left.size:
            break
        unlinked = left[roots[member_idx[left]] != roots[member_idx[left + gap]]]
        equal = sketches.take(unlinked, axis=0) == sketches.take(unlinked + gap, axis=0)
        matched = unlinked[
            np.bitwise_count(equal.view(np.uint64)).sum(axis=1) >= min_agreement
        ]
        roots = arrays.merge_components(
            roots, member_idx[matched], member_idx[matched + gap]
        )
    non_root = members != members[roots]
    return {"a": members[non_root], "b": members[roots][non_root]}
