"""Shingle sets and their min-max hash signatures (Ji et al., Min-Max Hash, ICDM 2013).

Under a random permutation, the maxima of two sets collide with the same probability as their
minima: the Jaccard similarity. Keeping both gives two unbiased estimates per hash evaluation, with
slightly lower variance than two minima because they are sampled without replacement.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from staywise.llm import ragged
from staywise.llm.batches import map_texts, record
from staywise.llm.hashing import hash_ngrams, mix64
from staywise.llm.words import Words

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class MinMaxHash:
    """Shingling, similarity threshold and LSH banding settings for near-duplicate detection.

    A text's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams,
    after ASCII lowercasing. A text with fewer words has one shingle, and a text with no words has
    none. Two sets are similar if their Jaccard similarity is at least ``percent / 100``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    permutations_per_band: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.permutations_per_band) < 1:
            raise ValueError(
                "shingles need a word, and signatures a band and a permutation"
            )
        if not 1 <= self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    def miss_probability(self) -> float:
        """Return the LSH false-negative rate at the similarity threshold (about 3e-6 by default)."""
        return (
            1 - (self.percent / 100) ** (2 * self.permutations_per_band)
        ) ** self.bands

    def shingles(self, text: Column | str = "text") -> Column:
        """Return each text's shingle set as a sorted array column."""
        return map_texts(lambda texts: pa.array(self.sets(texts)), "array<long>", text)

    def summary(self, text: Column | str = "text") -> Column:
        """Return a struct of ``n_shingles``, a 128-bit set ``digest`` and per-band LSH ``buckets``."""
        schema = "struct<n_shingles: long, digest: binary, buckets: array<long>>"
        return map_texts(lambda texts: self._summaries(self.sets(texts)), schema, text)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, deduplicated shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        hashes, offsets = hash_ngrams(words.hashes(), words.offsets, self.shingle_words)
        sorted_rows = map(np.sort, np.split(hashes.view(np.int64), offsets[1:-1]))
        return [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
            for row in sorted_rows
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the min and max hashes as an array of shape ``(n_sets, n_permutations, 2)``."""
        permutation_ids = np.arange(self.bands * self.permutations_per_band)
        # Shingles are already hashed, and multiplying by an odd number permutes 32-bit integers.
        multipliers = mix64(permutation_ids, self.seed).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(shingle_sets), len(multipliers)), 2**32 - 1, dtype=np.uint32
        )
        max_hashes = np.zeros_like(min_hashes)
        for shingles, row_min, row_max in zip(shingle_sets, min_hashes, max_hashes):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                chunk = shingles[start : start + _SHINGLES_PER_STEP].astype(np.uint32)
                permuted = np.multiply.outer(multipliers, chunk)
                np.minimum(row_min, permuted.min(axis=1), out=row_min)
                np.maximum(row_max, permuted.max(axis=1), out=row_max)
        return np.stack([min_hashes, max_hashes], axis=2)

    def _summaries(self, shingle_sets: list[np.ndarray]) -> pa.StructArray:
        band_signatures = (
            self.signatures(shingle_sets)
            .view(np.uint64)
            .reshape(len(shingle_sets), self.bands, -1)
        )
        buckets = mix64(band_signatures).sum(axis=2).view(np.int64)
        return record(
            n_shingles=list(map(len, shingle_sets)),
            digest=list(map(xxhash.xxh3_128_digest, shingle_sets)),
            buckets=ragged.to_lists(
                buckets.ravel(), self.bands * np.arange(len(shingle_sets) + 1)
            ),
        )
