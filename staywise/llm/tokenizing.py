"""Encode full texts as token ids, with a cache so each distinct word is tokenized only once."""

import os
import string
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staywise.llm import ragged
from staywise.llm.words import Words

# Larger batches contain more repeated words, so they benefit more from deduplication.
ENCODE_BYTES = 6 * 2**20
CACHE_BYTES = 64 * 2**20

ID_LIST_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 64

# Per-word encoding is enabled only if it gives the same ids as full-text encoding for this text.
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 3 .\r\n' s\x0b\x0cÉté 語 語 "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """A word-to-token-ids cache backed by two Arrow arrays and cleared when full."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text's words, concatenated in order, and the text offsets."""
        cache_indices = self._entries(words.vocabulary)
        ids, offsets = ragged.from_lists(
            self._ids.take(cache_indices).take(words.codes)
        )
        return ids, offsets[words.offsets]

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        # Look up the cached words in the batch, so the hash table is built on the smaller side.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        (hits,) = (vocab_indices >= 0).nonzero()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits

        (misses,) = (cache_indices < 0).nonzero()
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], ID_LIST_TYPE)


class TextEncoder:
    """Produces the same ids as the ``tokenizers`` library with ``add_special_tokens=False``.

    Tokenizers with an end-of-word suffix are run on distinct words, which is several times faster.
    Others are run on full texts. Truncation and padding are disabled regardless of the file's
    settings.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = _word_end_flags(self._tokenizer)
        self._cuts = _word_boundary_table(self._tokenizer)
        self._cache = WordCache(self._encode_words)

        probe = pa.array([_PROBE_TEXT])
        per_word_ids, _ = self._cache.ids_of(Words.cut(probe, self._cuts))
        full_text_ids, _ = ragged.from_lists(self._encode_each(probe))
        self._by_word = self._ends_word.any() and np.array_equal(
            per_word_ids, full_text_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each, and return the ids and offsets."""
        if self._by_word:
            ids, offsets = self._cache.ids_of(Words.cut(texts, self._cuts))
        else:
            ids, offsets = ragged.from_lists(self._encode_each(texts))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [np.array(self._ids(t), np.int32) for t in texts.to_pylist()], ID_LIST_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching alphabetic ones and splitting their ids at end-of-word tokens."""
        is_alpha = pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(words))
        word_batches = map(
            " ".join, batched(words.filter(is_alpha).to_pylist(), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, word_batches)), np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != is_alpha.true_count:
            return self._encode_each(words)
        non_alpha_ids = self._encode_each(words.filter(pc.invert(is_alpha)))
        id_lists = pa.concat_arrays(
            [non_alpha_ids, ragged.to_lists(ids, np.append(0, word_ends))]
        )
        return id_lists.take(pc.sort_indices(pc.sort_indices(is_alpha)))


def _word_end_flags(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that end a word."""
    vocabulary = tokenizer.get_vocab()
    flags = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        flags[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return flags


def _word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can be split into words.

    Splits occur before whitespace and between a letter and punctuation, but not in special tokens.
    """
    can_split = np.zeros((256, 256), dtype=bool)
    can_split[:, list(string.whitespace.encode())] = True
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split
