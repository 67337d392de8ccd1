"""Vectorized 64-bit hash functions that are deterministic across machines."""

import numpy as np
import pyarrow as pa

from staywise.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer. Each seed gives a different permutation."""
    bits = values.astype(np.uint64) + _INCREMENT * (seed + 1) % 2**64
    bits = (bits ^ bits >> 30) * _MULTIPLIERS[0]
    bits = (bits ^ bits >> 27) * _MULTIPLIERS[1]
    return bits ^ bits >> 31


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute tabulation hashes by summing a pseudorandom value for each (position, byte) pair."""
    data, offsets = ragged.from_binary(strings)
    return mix64(ragged.sum_rows(mix64(ragged.places(offsets) << 8 | data), offsets))


def hash_ngrams(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams within each row, and their row offsets.

    A row shorter than ``n`` is padded to a single n-gram, and an empty row has none.
    """
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    padded = np.insert(values, np.repeat(offsets[1:], padding), 0)

    hashes = np.zeros(max(len(padded) - n + 1, 0), dtype=np.uint64)
    for i in range(n):
        hashes *= _INCREMENT
        hashes += padded[i : i + len(hashes)]
    ngram_offsets = ragged.lengths_to_offsets(ngram_counts)
    row_shifts = ragged.lengths_to_offsets(lengths + padding) - ngram_offsets
    ngram_starts = np.arange(ngram_offsets[-1]) + np.repeat(
        row_shifts[:-1], ngram_counts
    )
    return mix64(hashes.take(ngram_starts), n), ngram_offsets
