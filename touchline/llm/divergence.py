"""Quality rules that compare a document with reference distributions for its language.

Two histograms are compared by Jensen-Shannon distance: one of character classes, and one of the
language's common words with a final bin for all other words. `compute_text_metrics` scans each text
once; reference fitting and rule evaluation need only its counts. All logic uses built-in SQL
functions.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import named_exprs
from touchline.llm import text_counts
from touchline.llm.columns import (
    array_sum,
    bind,
    evaluate_once,
    null_to_empty,
    temp_column_name,
    with_struct_fields,
)
from touchline.storage.scratch import materialize

# The most frequent function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "en": "the of and to a in is that it for was on with as be by this are at from have not",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se",
    "it": "di e il la che in a per un è del non con i le si da una della al sono come",
    "nl": "de van het een en in is dat op te zijn voor met die niet aan er om ook als bij door",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos",
}
# A sample of n items over k + 1 bins has an expected divergence of about this constant times k / n.
SAMPLING_DIVERGENCE = 1 / (8 * math.log(2))


@dataclass(frozen=True)
class RejectionThresholds:
    """Thresholds for rejecting a document.

    A document fails outright with fewer than `min_words` words or too many words in repeated runs.
    A histogram is checked only if it reaches its `min_` size. Its squared distance may exceed the
    squared `max_` value by up to `noise_allowance` times the divergence expected from sampling
    noise at that size.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_histogram_chars: int = 100
    max_char_distance: float = 0.2
    min_histogram_words: int = 50
    max_word_distance: float = 0.25
    noise_allowance: float = 2.0


def compute_text_metrics(
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: Mapping[str, str] = COMMON_WORDS,
) -> Column:
    """Build a struct of the per-document metrics used by the quality rules.

    It holds `language`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and
    the histograms `class_counts` and `word_counts`. A null or empty text has counts of 0. Null is
    treated as a separate language. `word_counts` is null for languages missing from `common_words`.
    """
    text = null_to_empty(text_col)
    language = null_to_empty(lang_col)
    vocab_map = F.create_map(
        *(F.lit(part) for entry in common_words.items() for part in entry)
    )
    lang_vocab = F.split(F.try_element_at(vocab_map, language), " ")
    full_vocab = {word for words in common_words.values() for word in words.split()}

    def build_metrics(words: Column, classes: Column) -> Column:
        spaces, symbols = (
            classes[text_counts.CLASSES.index(name)] for name in ("space", "symbol")
        )
        return F.struct(
            language.alias("language"),
            F.size(words).cast("bigint").alias("n_words"),
            (array_sum(classes) - spaces).alias("word_chars"),
            symbols.alias("n_symbols"),
            text_counts.count_duplicate_lines(text).alias("n_dup_lines"),
            text_counts.count_repeated_words(words).alias("n_repeat_words"),
            classes.alias("class_counts"),
            text_counts.word_histogram(words, lang_vocab, full_vocab).alias(
                "word_counts"
            ),
        )

    return bind(
        text_counts.extract_words(text),
        lambda words: bind(
            text_counts.class_counts(text, words),
            lambda classes: build_metrics(words, classes),
        ),
    )


def fit_reference_histograms(
    metrics_df: DataFrame, min_documents: int = 10
) -> DataFrame:
    """Fit unnormalised reference `class_counts` and `word_counts`, one row per `language`.

    `metrics_df` has the fields of `compute_text_metrics` as columns, and all its rows are used.
    Each character class uses its median proportion, which is robust to a minority of outliers.
    Languages with fewer than `min_documents` texts containing a word get no reference.
    """
    # Round proportions to thousandths to keep the exact median's aggregation state small.
    medians = [
        F.median(F.round(1000 * F.col("class_counts")[i] / F.col("n_chars")))
        for i in range(len(text_counts.CLASSES))
    ]
    char_histograms = (
        metrics_df.where("n_words > 0")
        .withColumn("n_chars", array_sum(F.col("class_counts")))
        .groupBy("language")
        .agg(
            F.array(*medians).alias("class_counts"), *named_exprs(documents="count(*)")
        )
        .where(F.col("documents") >= min_documents)
    )
    word_histograms = (
        metrics_df.select("language", F.posexplode("word_counts").alias("bin", "count"))
        .groupBy("language", "bin")
        .agg(*named_exprs(total="sum(count)"))
        .groupBy("language")
        .agg(*named_exprs(word_counts="sort_array(collect_list((bin, total))).total"))
    )
    return materialize(
        char_histograms.drop("documents").join(word_histograms, "language", "left")
    )


def apply_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: RejectionThresholds = RejectionThresholds(),
    metrics: Column | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all) plus each document's counts, distances and flags.

    If `references` is omitted, it is fitted on `docs`. Pass `metrics=compute_text_metrics(...)` to
    use other column names or word lists. The five counts come from `compute_text_metrics`.
    `char_distance` and `word_distance` range from 0 to 1; they are null, and never cause rejection,
    if the text is too short or its language has no reference. `base_failed` flags too few words or
    too much repetition, `divergent` flags an excessive distance, and `kept` means neither is set.
    Null and empty texts fail, duplicate rows get the same result, and input columns with these
    names are overwritten.
    """
    results_df, result_col = _with_rule_results(
        docs, references, thresholds, metrics, keep or ["*"]
    )
    return with_struct_fields(results_df, F.col(result_col)).drop(result_col)


def drop_divergent(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: RejectionThresholds = RejectionThresholds(),
    metrics: Column | None = None,
) -> DataFrame:
    """Return the rows that pass `apply_rules`, with their columns unchanged."""
    results_df, result_col = _with_rule_results(
        docs, references, thresholds, metrics, ["*"]
    )
    return results_df.where(F.col(result_col).kept).drop(result_col)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between histograms with the same bins; null if either is empty."""

    def normalise(counts: Column) -> Column:
        return bind(
            array_sum(counts, "double"),
            lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalise(left), normalise(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(array_sum(terms, "double")) / 2)


def _with_rule_results(
    docs: DataFrame,
    references: DataFrame | None,
    thresholds: RejectionThresholds,
    metrics: Column | None,
    keep: list[str],
) -> tuple[DataFrame, str]:
    """Return a DataFrame of the `keep` columns plus a result struct, and the struct's column name."""
    metrics_col = temp_column_name()
    reference_col = temp_column_name()
    result_col = temp_column_name()
    metrics_df = docs.select(
        *keep,
        evaluate_once(compute_text_metrics() if metrics is None else metrics).alias(
            metrics_col
        ),
    )
    if references is None:
        metrics_df = materialize(metrics_df)
        references = fit_reference_histograms(metrics_df.select(f"{metrics_col}.*"))
    joined = metrics_df.join(
        references.select(F.struct("*").alias(reference_col)),
        F.col(metrics_col).language == F.col(reference_col).language,
        "left",
    )
    results = evaluate_once(
        _evaluate_rules(F.col(metrics_col), F.col(reference_col), thresholds)
    )
    return (
        joined.withColumn(result_col, results).drop(metrics_col, reference_col),
        result_col,
    )


def _evaluate_rules(
    metrics: Column, reference: Column, thresholds: RejectionThresholds
) -> Column:
    def compute_distance(histogram: str, min_size: int) -> Column:
        distance = jensen_shannon_distance(metrics[histogram], reference[histogram])
        return F.when(array_sum(metrics[histogram]) >= min_size, distance)

    def exceeds_limit(distance: Column, limit: float, counts: Column) -> Column:
        noise = SAMPLING_DIVERGENCE * F.try_divide(
            F.size(counts) - 1, array_sum(counts)
        )
        return F.coalesce(
            distance**2 > limit**2 + thresholds.noise_allowance * noise, F.lit(False)
        )

    def build_results(distance: Column) -> Column:
        chars_divergent = exceeds_limit(
            distance.chars, thresholds.max_char_distance, metrics.class_counts
        )
        divergent = chars_divergent | exceeds_limit(
            distance.words, thresholds.max_word_distance, metrics.word_counts
        )
        repetitive = (
            100 * metrics.n_repeat_words
            > thresholds.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < thresholds.min_words) | repetitive
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return F.struct(
            *(metrics[name].alias(name) for name in count_fields),
            base_failed.alias("base_failed"),
            (~base_failed & ~divergent).alias("kept"),
            distance.chars.alias("char_distance"),
            distance.words.alias("word_distance"),
            divergent.alias("divergent"),
        )

    distances = F.struct(
        compute_distance("class_counts", thresholds.min_histogram_chars).alias("chars"),
        compute_distance("word_counts", thresholds.min_histogram_words).alias("words"),
    )
    return bind(distances, build_results)
