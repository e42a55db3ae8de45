"""Dense text features for toxicity classification, and term counts for learning lexicons."""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm import arrays

# Common abusive English words by category. All other words and languages are learned from labels.
# These match against every text, so none may be common in another language (e.g. "die" in German).
SEED_LEXICONS = {
    "insult": "cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid "
    "ugly useless worthless",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
    "threat": "destroy hurt kill murder punch shoot strangle",
}
# Forms of "you" in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself you're du dich dir dein deine euch tu toi ton vous votre tú usted"
# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# A term is a prefix of a word with a trailing space appended, so it is a stem or a whole word.
TERM_LENGTHS = range(3, 9)
PROXIMITY_WINDOW = 5
# Added to the word count to smooth densities, so one match in a very short text does not dominate.
PRIOR_WORDS = 20

# The columns of `dense_features`. All but the last are fractions of a text's word count. A hit is a
# match in any lexicon, `learned` is the weighted count of learned-lexicon matches, and
# `further_hits` excludes the first match, which is often spurious.
FEATURES = (
    *("hits", *SEED_LEXICONS, "second_person", "hits_near_you", "shouted", "emphatic"),
    *("obfuscated", "disguised_hits", "learned", "further_hits", "distinct_hits"),
)

# Maps each learned term to its toxicity weight, from 0 to 1.
Lexicon = Mapping[str, float]


class WordBatch:
    """A tokenised batch of texts. Word properties are computed once per distinct spelling."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = arrays.split_words(texts)
        encoded = words.dictionary_encode()
        self.spellings = encoded.dictionary
        self.spelling_ids = encoded.indices.to_numpy()
        self.bare = pc.utf8_trim(
            self.spellings, "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’¿¡…"
        )
        data, offsets = arrays.to_byte_buffers(pc.utf8_lower(self.bare))
        leet_table = bytes.maketrans(
            *("".join(chars).encode() for chars in zip(*LEETSPEAK_MAP.items()))
        )
        normalised = pa.py_buffer(data.tobytes().translate(leet_table))
        forms = pa.LargeStringArray.from_buffers(
            len(self.bare), pa.py_buffer(offsets), normalised
        )
        encoded = forms.cast(pa.string()).dictionary_encode()
        self.forms = encoded.dictionary
        self.form_ids = encoded.indices.to_numpy()[self.spelling_ids]

    @cached_property
    def text_ids(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.parent_indices(self.offsets)

    def terms(self, length: int) -> pa.Array:
        """Return the `length`-character term of each distinct normalised form, or null if too short."""
        padded = pc.binary_join_element_wise(self.forms, " ", "")
        long_enough = pc.greater_equal(pc.utf8_length(padded), length)
        return pc.if_else(long_enough, pc.utf8_slice_codeunits(padded, 0, length), None)

    def among(self, vocabulary: str) -> np.ndarray:
        """Return the indices of words whose normalised form is in the space-separated `vocabulary`."""
        in_vocabulary = arrays.to_numpy(
            pc.is_in(self.forms, pa.array(vocabulary.split()))
        )
        return np.flatnonzero(in_vocabulary[self.form_ids])

    def spelled(self, spelling_mask: pa.Array) -> np.ndarray:
        """Return the indices of words whose spelling is selected by `spelling_mask`."""
        return np.flatnonzero(arrays.to_numpy(spelling_mask)[self.spelling_ids])

    def per_text(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the words at `word_indices` per text, optionally weighted."""
        return np.bincount(self.text_ids[word_indices], weights, len(self.offsets) - 1)


def count_terms(
    texts: pa.Array, max_per_text: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all terms in `texts` with their term frequencies and document frequencies.

    Within a text, a term counts once per distinct word it prefixes, capped at `max_per_text`.
    """
    words = WordBatch(texts)
    text_form_pairs, _ = arrays.distinct_counts((words.text_ids << 32) | words.form_ids)
    text_ids = text_form_pairs >> 32
    form_ids = text_form_pairs & 0xFFFFFFFF
    terms, term_freqs, doc_freqs = [], [], []
    for length in TERM_LENGTHS:
        encoded = words.terms(length).dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[form_ids]
        term_text_pairs, form_counts = arrays.distinct_counts(
            ((term_ids << 32) | text_ids)[term_ids >= 0]
        )
        terms.append(encoded.dictionary)
        term_freqs.append(
            np.bincount(term_text_pairs >> 32, np.minimum(form_counts, max_per_text))
        )
        doc_freqs.append(np.bincount(term_text_pairs >> 32))
    return (
        pa.concat_arrays(terms),
        np.concatenate(term_freqs),
        np.concatenate(doc_freqs),
    )


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text. A text with no words gets all zeros."""
    words = WordBatch(texts)
    smoothed_lengths = np.diff(words.offsets) + PRIOR_WORDS

    terms = pa.array(list(lexicon), pa.string())
    weights = np.array([*lexicon.values(), 0.0])
    form_weights = np.zeros(len(words.forms))
    for length in set(map(len, lexicon)):
        term_indices = pc.index_in(words.terms(length), terms).fill_null(-1).to_numpy()
        form_weights = np.maximum(form_weights, weights[term_indices])
    learned_hits = np.flatnonzero((form_weights > 0)[words.form_ids])
    seed_hits = [words.among(vocabulary) for vocabulary in SEED_LEXICONS.values()]
    hits = np.unique(np.concatenate((learned_hits, *seed_hits)))
    _, first_occurrences = np.unique(
        (words.text_ids[hits] << 32) | words.form_ids[hits], True
    )

    pronouns = words.among(SECOND_PERSON)
    # Offset each text's positions so the proximity window never crosses a text boundary.
    pronoun_pos, hit_pos = (
        indices + words.text_ids[indices] * PROXIMITY_WINDOW
        for indices in (pronouns, hits)
    )
    near_pronoun = pronoun_pos.searchsorted(
        hit_pos - PROXIMITY_WINDOW
    ) < pronoun_pos.searchsorted(hit_pos + PROXIMITY_WINDOW, "right")

    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.bare), pc.greater(pc.utf8_length(words.bare), 1)
    )
    is_emphatic = pc.match_substring_regex(words.spellings, r"[!?]")
    is_obfuscated = pc.match_substring_regex(words.bare, r"[A-Za-z][0-9@$*#!]+[A-Za-z]")
    style_indices = [
        words.spelled(mask) for mask in (is_all_caps, is_emphatic, is_obfuscated)
    ]
    obfuscated_hits = np.intersect1d(hits, style_indices[-1], assume_unique=True)

    indices_by_feature = (
        hits,
        *seed_hits,
        pronouns,
        hits[near_pronoun],
        *style_indices,
        obfuscated_hits,
    )
    return np.column_stack(
        (
            *(
                words.per_text(indices) / smoothed_lengths
                for indices in indices_by_feature
            ),
            words.per_text(learned_hits, form_weights[words.form_ids[learned_hits]])
            / smoothed_lengths,
            np.maximum(words.per_text(hits) - 1, 0) / smoothed_lengths,
            words.per_text(hits[first_occurrences]),
        )
    )
