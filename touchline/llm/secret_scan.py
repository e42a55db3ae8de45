"""Secret detection that uses prevalence to distinguish real credentials from copied examples.

A value that appears under many owners is a documentation sample or a test fixture. One that looks
random and belongs to a single owner is probably live. This module uses only built-in SQL functions,
and only a value's SHA-256 is ever aggregated or stored.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.llm.columns import bind, null_to_empty, temp_column_name
from touchline.storage.scratch import materialize


class SecretRule(NamedTuple):
    """A regex detection rule. The span is the whole match, and the value is capture group `group`.

    Matches of a `base` rule are always reported. Other matches are reported only if they look live
    and are not widely copied.
    """

    kind: str
    pattern: str
    base: bool = False
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        base=True,
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", base=True),
    SecretRule("hex", r"[0-9a-f]{32,}", base=True),
    SecretRule("url", r"://[^\s:/@]++:([^\s/@]{8,}+)@", group=1),
    # A long string mixing upper case, lower case and digits, like most service tokens.
    SecretRule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
    ),
)
# Common placeholders for real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{6}|12345678"
)
MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class PrevalenceThresholds:
    """Minimum owner and repository counts for a value to be considered a widely copied example."""

    example_owners: int = 5
    example_repositories: int = 5

    def verdict(self) -> Column:
        """Classify a value as `example`, `placeholder`, `shared` (by a few owners) or `live`."""
        is_example = (F.col("n_owners") >= self.example_owners) & (
            F.col("n_repositories") >= self.example_repositories
        )
        return (
            F.when(is_example, "example")
            .when(~F.col("live_looking"), "placeholder")
            .when(F.col("n_owners") > 1, "shared")
            .otherwise("live")
        )


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    thresholds: PrevalenceThresholds = PrevalenceThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan `docs` for secrets and return one row of `doc_id` and `findings` per input row.

    A finding has `start` and `end` (0-based code points, end exclusive), `rule` (its index in
    `RULES`), `kind`, `base`, `value_sha256`, `n_repositories`, `n_owners` and `verdict`. Findings
    are ordered by start and rule. Matches of one rule are leftmost and never overlap; those of
    different rules may. Null and empty texts have no findings. All null owners count as one owner,
    and likewise for repositories. Duplicate rows are preserved, and other columns are ignored.
    """
    scanned = _scan(docs, repository, owner, F.col(id_col), text_col)
    clean_docs = scanned.where("text_key IS NULL").select("doc_id")
    flagged_docs = scanned.where("text_key IS NOT NULL").select("doc_id", "text_key")
    return (
        flagged_docs.join(_findings_per_text(scanned, thresholds), "text_key", "left")
        .unionByName(clean_docs, allowMissingColumns=True)
        .select("doc_id", F.coalesce("findings", F.array()).alias("findings"))
    )


def redact_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    thresholds: PrevalenceThresholds = PrevalenceThresholds(),
    mask: str = "[SECRET]",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace all findings except widely copied examples with `mask`, keeping all rows and columns.

    Overlapping findings share one mask. If `length_col` exists, it is updated to the new length of
    each redacted text. Texts without a candidate match, including nulls, pass through unchanged and
    are not shuffled.
    """
    text = null_to_empty(text_col)
    key_col = temp_column_name()
    spans_col = temp_column_name()
    has_candidate = reduce(or_, (text.rlike(rule.pattern) for rule in RULES))
    flagged_docs = docs.where(has_candidate)
    findings = _findings_per_text(
        _scan(flagged_docs, repository, owner, F.lit(0), text_col), thresholds
    ).select(
        F.col("text_key").alias(key_col),
        F.filter("findings", lambda finding: finding.verdict != "example").alias(
            spans_col
        ),
    )
    redacted = flagged_docs.join(findings, _text_hash(text) == F.col(key_col), "left")
    updates = {
        text_col: _mask_spans(text, F.col(spans_col), mask),
        length_col: F.length(text_col),
    }
    for column in filter(docs.columns.__contains__, updates):
        new_value = F.when(F.size(spans_col) > 0, updates[column]).otherwise(
            F.col(column)
        )
        redacted = redacted.withColumn(column, new_value)
    return redacted.drop(key_col, spans_col).union(docs.where(~has_candidate))


def _text_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _find_matches(text: Column, rule_idx: int, rule: SecretRule) -> Column:
    """Return a rule's matches in order, each with its end offset relative to the previous end."""

    def to_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        has_varied_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(rule_idx).alias("rule"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("length"),
            (F.length(value) >= rule.min_length).alias("long_enough"),
            F.sha2(value, 256).alias("value_sha256"),
            (has_varied_chars & ~value.rlike(PLACEHOLDER_PATTERN)).alias(
                "live_looking"
            ),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, to_struct)
        ).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(rule.pattern), 0), annotate_matches)


def _scan(
    docs: DataFrame, repository: Column, owner: Column, doc_id: Column, text_col: str
) -> DataFrame:
    """Apply all rules in a single pass over the texts. Only rows with matches get a `text_key`."""
    matches = bind(
        null_to_empty(text_col),
        lambda text: F.concat(
            *(_find_matches(text, *entry) for entry in enumerate(RULES))
        ),
    )
    scanned = docs.select(
        doc_id.alias("doc_id"),
        repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"),
        F.col(text_col).alias("text"),
        matches.alias("matches"),
    )
    text_key = F.when(F.size("matches") > 0, _text_hash(null_to_empty("text")))
    return materialize(scanned.withColumn("text_key", text_key).drop("text"))


def _findings_per_text(
    scanned: DataFrame, thresholds: PrevalenceThresholds
) -> DataFrame:
    """Return the `findings` of each distinct text that has any."""
    matches = scanned.select(
        "text_key",
        "repository",
        "owner",
        F.posexplode("matches").alias("place", "match"),
    ).select("*", "match.*")
    # Partial aggregation collapses duplicates before each shuffle, so hot values cause no skew.
    prevalence = (
        matches.where("long_enough")
        .select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(*named_exprs(n_repositories="sum(count)", n_owners="count(*)"))
    )
    match_window = Window.partitionBy("text_key", "rule").orderBy("place")
    with_offsets = (
        matches.select("text_key", "place", "match.*")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .where("long_enough")
    )
    classified = with_offsets.join(materialize(prevalence), "value_sha256").withColumns(
        {
            "start": F.col("end") - F.col("length"),
            "kind": F.lit([rule.kind for rule in RULES])[F.col("rule")],
            "base": F.lit([rule.base for rule in RULES])[F.col("rule")],
            "verdict": thresholds.verdict(),
        }
    )
    finding = F.struct(
        *"start rule end kind base value_sha256 n_repositories n_owners verdict".split()
    )
    # Materializing both sides of a join lets Spark split its skewed partitions.
    return materialize(
        classified.where("base OR verdict IN ('live', 'shared')")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace `spans` in `text` with `mask`, merging overlaps. `spans` must be a non-empty array.

    With starts and ends sorted separately, the unmasked segments are exactly those from an end
    to the next start.
    """

    def build_masked_text(parts: Column) -> Column:
        def build_segment(end: Column, i: Column) -> Column:
            next_start = F.get(parts.starts, i + 1)
            length = (F.coalesce(next_start, F.size(parts.characters)) - end).cast(
                "int"
            )
            segment = F.array_join(
                F.slice(parts.characters, end.cast("int") + 1, length), ""
            )
            return F.when(length >= 0, F.concat(F.lit(mask), segment))

        prefix = F.slice(parts.characters, 1, parts.starts[0].cast("int"))
        return F.array_join(
            F.concat(prefix, F.transform(parts.ends, build_segment)), ""
        )

    parts = F.struct(
        F.split(text, "").alias("characters"),
        spans["start"].alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind(parts, build_masked_text)
