"""Near-duplicate document clustering, verified against full shingle sets.

Documents with identical sets are first deduplicated. Chosen-path trees then generate candidate
groups, and only the texts in those groups are shuffled and compared exactly. The full list of pairs
is never materialized: tasks emit just enough edges to connect the components they find.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.llm.chosen_path import SKETCH_SCHEMA, ChosenPathForest
from touchline.llm.columns import sanitise_text, temp_column_name
from touchline.llm.exact_links import ExactSimilarityJoin
from touchline.llm.shingles import ShingleSets
from touchline.llm.workers import Columns, with_text_columns
from touchline.storage.scratch import Scratch, materialize

# Size, in 64-bit words, of the Bloom filter that keeps non-candidate texts out of shuffles.
BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose shingle set similarity meets the forest's threshold.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle has `shingle_words` words,
    and a shorter text forms a single shingle. A null or empty text has none and matches nothing.
    For exact comparison, each candidate group is split into blocks of about `block_rows` texts or
    `block_bytes` bytes, whichever is smaller.
    """

    forest: ChosenPathForest = ChosenPathForest()
    shingle_words: int = 5
    block_rows: int = 512
    block_bytes: int = 4 << 20
    id_col: str = "doc_id"
    text_col: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

        `component_id` is the smallest id in the row's connected component, and `kept` is true if it
        equals the row's id. Rows that share an id are treated as separate documents. Null ids sort
        last. Other columns are ignored.
        """
        return self._with_keepers(docs).selectExpr(
            "doc_id",
            "n_shingles",
            "keeper.doc_id AS component_id",
            "doc_id <=> keeper.doc_id AS kept",
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, choosing the smallest id. Columns are unchanged.

        Rows with the same id and text are deduplicated even if they contain no words.
        """
        duplicates = materialize(
            self._with_keepers(docs)
            .groupBy("doc_id", "row_hash")
            .agg(
                *named_exprs(
                    stays="bool_or(row_hash = keeper.row_hash)", copies="count(*)"
                )
            )
            .where("NOT stays OR copies > 1")
        )
        candidates, non_candidates = _split_by_bloom_filter(
            docs, self._row_hash(), duplicates
        )
        duplicate_col = temp_column_name()
        hash_col = temp_column_name()
        return (
            self._join_rows(candidates, duplicates, duplicate_col, "left")
            .where(F.coalesce(F.col(duplicate_col).stays, F.lit(True)))
            .withColumn(hash_col, self._row_hash())
            .dropDuplicates([self.id_col, hash_col])
            .drop(duplicate_col, hash_col)
            .union(non_candidates)
        )

    def _row_hash(self) -> Column:
        """Hash the id and text to distinguish rows that share an id."""
        return F.xxhash64(F.col(self.id_col), F.col(self.text_col))

    def _join_rows(
        self, docs: DataFrame, rows: DataFrame, struct_col: str, how: str
    ) -> DataFrame:
        """Join `rows` to `docs` on `doc_id` and `row_hash`, nesting their columns in a struct."""
        row = F.col(struct_col)
        condition = (row.row_hash == self._row_hash()) & row.doc_id.eqNullSafe(
            F.col(self.id_col)
        )
        return docs.join(rows.select(F.struct("*").alias(struct_col)), condition, how)

    def _with_keepers(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `row_hash`, `n_shingles` and `keeper`.

        `keeper` holds the `doc_id` and `row_hash` of the cluster's representative.
        """

        def compute_signatures(texts: pa.Array) -> Columns:
            shingle_sets = ShingleSets.of(texts, self.shingle_words)
            columns = {
                "n_shingles": shingle_sets.sizes,
                "fingerprint": shingle_sets.fingerprints(),
            }
            return columns | self.forest.sketch(shingle_sets)

        texts = docs.select(
            F.col(self.id_col).alias("doc_id"),
            self._row_hash().alias("row_hash"),
            F.col(self.text_col).alias("text"),
        )
        schema = f"n_shingles bigint, fingerprint binary, {SKETCH_SCHEMA}"
        signatures = materialize(
            with_text_columns(texts, "text", compute_signatures, schema).drop("text")
        )
        row_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
        with Scratch(docs.sparkSession) as scratch:
            distinct_sets = scratch.materialize(
                signatures.where("n_shingles > 0")
                .groupBy("fingerprint", "roots", "sketch")
                .agg(F.min(row_key).alias("keeper"))
                .withColumn("member", F.monotonically_increasing_id())
            )
            candidates = distinct_sets.join(
                self.forest.candidate_groups(distinct_sets), "member"
            )
            members = self._with_texts(
                docs, candidates.select("keeper.*", "member", "group"), scratch
            )
            sizes = self.shingle_words, self.block_rows, self.block_bytes
            exact_join = ExactSimilarityJoin(
                Fraction(str(self.forest.threshold)), *sizes, scratch
            )
            clustered = distinct_sets.join(exact_join.components(members), "member")
            representatives = clustered.groupBy("component").agg(
                F.min("keeper").alias("keeper")
            )
            clusters = clustered.select("fingerprint", "component").join(
                scratch.materialize(representatives), "component"
            )
            # A set's representative never sorts before its cluster's, so min() picks the latter.
            assignments = materialize(
                clusters.unionByName(
                    distinct_sets.select("fingerprint", "keeper"),
                    allowMissingColumns=True,
                )
                .groupBy("fingerprint")
                .agg(F.min("keeper").alias("keeper"))
            )
        return signatures.join(assignments, "fingerprint", "left").select(
            "doc_id",
            "row_hash",
            "n_shingles",
            F.coalesce("keeper", row_key).alias("keeper"),
        )

    def _with_texts(
        self, docs: DataFrame, candidates: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Join `candidates` to their texts and materialize `member`, `group` and `text`."""
        candidates = scratch.materialize(candidates)
        struct_col = temp_column_name()
        doc_texts = docs.select(self.id_col, self.text_col)
        prefiltered, _ = _split_by_bloom_filter(doc_texts, self._row_hash(), candidates)
        matched = self._join_rows(prefiltered, candidates, struct_col, "inner")
        text = sanitise_text(self.text_col).alias("text")
        texts = matched.select(f"{struct_col}.member", f"{struct_col}.group", text)
        return scratch.materialize(texts.distinct())


def _split_by_bloom_filter(
    docs: DataFrame, row_hash: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into possible matches and definite non-matches for the `row_hash` of `keys`.

    The Bloom filter has a fixed size. Saturation only adds false positives to the first DataFrame.
    """
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_filter = keys.groupBy(
        F.pmod(F.shiftright("row_hash", 6), BLOOM_FILTER_WORDS).alias(index_col)
    ).agg(F.expr("bit_or(shiftleft(1L, int(row_hash & 63)))").alias(bits_col))
    condition = F.pmod(F.shiftright(row_hash, 6), BLOOM_FILTER_WORDS) == F.col(
        index_col
    )
    joined = docs.join(F.broadcast(bloom_filter), condition, "left")
    may_match = F.getbit(bits_col, row_hash.bitwiseAND(63).cast("int")).eqNullSafe(1)
    return joined.where(may_match).drop(index_col, bits_col), joined.where(
        ~may_match
    ).drop(index_col, bits_col)
