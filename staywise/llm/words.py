"""Vectorised word tokenisation. A word is a run of characters other than ASCII whitespace."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staywise.llm import ragged
from staywise.llm.hashing import hash_strings


class Words(NamedTuple):
    """Texts as ragged ``codes`` into a ``vocabulary``, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split non-null texts into words."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> Self:
        """Dictionary-encode pre-tokenised texts, dropping empty tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = ragged.lengths_to_offsets(token_lists.value_lengths().to_numpy())
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets -= empty_indices.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)

    @classmethod
    def cut(cls, texts: pa.Array, boundary_table: np.ndarray) -> Self:
        """Split texts between adjacent bytes ``a`` and ``b`` where ``boundary_table[a, b]`` is true."""
        data, text_offsets = ragged.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = boundary_table.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = ragged.to_binary(data, boundaries).dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.string())
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            boundaries.searchsorted(text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash per word occurrence. Unlike codes, hashes are stable across batches."""
        return hash_strings(self.vocabulary).take(self.codes)

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, one per vocabulary entry, over the words of each text."""
        return ragged.sum_rows(np.asarray(word_values).take(self.codes), self.offsets)
