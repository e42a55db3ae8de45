"""Small test corpora. All texts, including the junk samples, are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.frames import local_frame

FUNCTION_WORDS = "the of and to a in is that it for was on".split()
SYLLABLES = "ba ke li mo nu pa re si to vu an el ir os um sha tre".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "It's 12.5% o'clock, they'll say:  \"Don't!\"\n\n  Next\tline \n",
    "naïve ÉCOLE Straße é ΟΔΟΣ 東京都 😀👍🏽 𠀘 İstanbul",
    "no break   wide　\u0085 \x1c\x00 <|endoftext|> ≮  ",
    "x" * 700,
    " " * 300 + "'s's'll" * 60,
]
# Includes null, negative and duplicate ids, plus an exact duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (-1, "twice"),
    (-1, "twice"),
    (3, "same id"),
]


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_tokens(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in whitespace_tokens(text)]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences and lines that mix synthetic words with English function words."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        if rng.random() < 0.3:
            (word,) = rng.choices(FUNCTION_WORDS, [1 / rank for rank in range(1, 13)])
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        if not words or "." in words[-1]:
            word = word.capitalize()
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(words).rstrip(",. \n") + "."


def generate_junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    text = generate_prose(seed, n_words)
    variants = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        f"{text[:4]} " * n_words,
    )
    return variants[seed % 3]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame of single-source English documents from `(doc_id, text)` rows."""
    docs = local_frame(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return docs.withColumns({"lang": F.lit("en"), "source": F.lit("web")})


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})
