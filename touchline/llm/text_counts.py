"""Per-text counts, implemented as built-in SQL expressions that need no shuffle."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.columns import array_sum, bind

WHITE_SPACE = r"\x20\x09-\x0D"
REPEAT_WINDOW = 5
# Character classes within words, most frequent first.
WORD_CLASSES = {
    "lower": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "upper": r"[\p{Lu}\p{Lt}]",
    "stop": r"[.,;:]",
    "emphasis": r"[!?]",
    "symbol": r"[#*$%&|<>]",
    "digit": r"\p{N}",
}
CLASSES = ("space", *WORD_CLASSES, "other")


def extract_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "")


def class_counts(text: Column, words: Column) -> Column:
    """Count the code points of `text` in each of `CLASSES`, given its extracted `words`.

    Each class is removed before the next is counted, so only the first pattern scans all the text.
    """

    def strip_classes(chars: Column, patterns: list[str]) -> Column:
        """Remove each pattern in turn; return the initial length and the length after each step."""
        if not patterns:
            return F.array(F.length(chars))
        stripped = F.regexp_replace(chars, patterns[0] + "+", "")
        return F.array_prepend(
            bind(stripped, lambda s: strip_classes(s, patterns[1:])), F.length(chars)
        )

    def diff_lengths(lengths: Column) -> Column:
        return F.transform(
            lengths,
            lambda length, i: length - F.coalesce(F.get(lengths, i + 1), F.lit(0)),
        )

    step_lengths = bind(
        F.concat_ws("", words), lambda s: strip_classes(s, [*WORD_CLASSES.values()])
    )
    return bind(F.array_prepend(step_lengths, F.length(text)), diff_lengths).cast(
        "array<bigint>"
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return bind(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "bigint"
    )


def word_histogram(words: Column, vocab: Column, full_vocab: Collection[str]) -> Column:
    """Return the count of each word in `vocab`, followed by the out-of-vocabulary count.

    `full_vocab` must contain every possible `vocab` word, so one lookup can filter out the rest.
    """

    def build_histogram(matches: Column) -> Column:
        counts = F.transform(
            vocab, lambda w: F.size(matches) - F.size(F.array_remove(matches, w))
        )
        return bind(
            counts,
            lambda arr: F.array_append(arr, F.size(words) - array_sum(arr, "int")),
        )

    return bind(
        F.filter(words, lambda word: word.isin(sorted(full_vocab))), build_histogram
    )


def count_repeated_words(words: Column, n: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by a word n-gram that occurs at least twice.

    N-grams are compared by 64-bit hash, and are sorted only for texts that contain a duplicate.
    """

    def count_covered_words(starts: Column) -> Column:
        """Sum the words in each n-gram, excluding its overlap with the previous one."""
        return array_sum(
            F.transform(
                starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(n))
            )
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram.hash == prev_ngram.hash) | (ngram.hash == next_ngram.hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = bind(
            bind(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    def hash_ngrams(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.size(hashes) - n + 1),
            lambda first, i: F.xxhash64(
                first, *(F.get(hashes, i + k) for k in range(1, n))
            ),
        )

    ngrams = bind(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return (
        F.when(F.size(words) > n, bind(ngrams, count_repeats))
        .otherwise(0)
        .cast("bigint")
    )
