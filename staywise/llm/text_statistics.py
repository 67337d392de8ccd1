"""Per-text statistics: counts of words, symbols, lines and repetitions."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staywise.llm import ragged
from staywise.llm.words import Words

# Characters counted as symbols, and the n-gram length in words used to detect repetition.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

Counts = dict[str, np.ndarray]


def compute_base_counts(texts: pa.Array, words: Words) -> Counts:
    """Compute exact counts from non-null texts and their :class:`Words`.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated 8-gram.
    """
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.invert(pc.ascii_is_space(lines.vocabulary))
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": _count_characters(words, SYMBOLS),
        "n_dup_lines": lines.total(has_word)
        - _count_distinct_words(lines)[0].total(has_word),
        "n_repeat_words": _count_repeated_words(words),
    }


def compute_shape_counts(texts: pa.Array, words: Words) -> Counts:
    """Compute additional counts: lines, word and character classes, and top word frequency."""
    distinct_words, frequencies = _count_distinct_words(words)
    vocabulary = words.vocabulary
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        ragged.places(words.offsets) > 0
    )
    return {
        "n_lines": pc.count_substring(texts, "\n").to_numpy() + 1,
        "n_distinct_words": distinct_words.counts,
        "n_doubled_words": ragged.sum_rows(repeats_previous, words.offsets),
        "n_commonest_word": ragged.reduce_rows(
            np.maximum, frequencies, distinct_words.offsets
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_letter_words": words.total(
            pc.utf8_is_alpha(pc.ascii_trim(vocabulary, ".,;:'\"()?"))
        ),
        "n_punctuation": _count_characters(words, string.punctuation),
    }


def _count_characters(words: Words, chars: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    data, offsets = ragged.from_binary(words.vocabulary)
    return words.total(
        ragged.sum_rows(np.isin(np.arange(256), list(chars.encode()))[data], offsets)
    )


def _count_distinct_words(words: Words) -> tuple[Words, np.ndarray]:
    """Return each text's distinct words and their frequencies in that text."""
    keys, counts = np.unique(
        ragged.offsets_to_row_ids(words.offsets) << 32 | words.codes, return_counts=True
    )
    offsets = keys.searchsorted(np.arange(len(words.offsets)) << 32)
    return Words(words.vocabulary, keys.astype(np.int32), offsets), counts


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram, using prefix doubling.

    Each round gives equal n-grams the same id, drops those that occur once, and doubles the width.
    """
    row_ids = ragged.offsets_to_row_ids(words.offsets)
    starts = np.arange(len(row_ids))
    keys = row_ids << 32 | words.codes
    width = 1
    while True:
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == REPEAT_WINDOW:
            break
        id_by_start = np.full(len(row_ids) + width, -1)
        id_by_start[starts] = ngram_ids
        within_text = starts + width < words.offsets[row_ids[starts] + 1]
        starts = starts[within_text & (id_by_start[starts + width] >= 0)]
        keys = id_by_start[starts] << 32 | id_by_start[starts + width]
        width = 2 * width

    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return ragged.sum_rows(newly_covered, starts.searchsorted(words.offsets))
