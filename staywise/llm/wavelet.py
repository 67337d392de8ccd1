"""A wavelet matrix over a token sequence (Claude and Navarro, SPIRE 2012).

Plane k holds the k-th highest bit of every token's code, after the tokens have been stably
partitioned by each of the higher bits. The planes use no more space than the codes, yet support
access, count and locate queries with one rank or select per plane.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import product
from typing import Self

import numpy as np

_BLOCK_BITS = 512
_WORDS_PER_BLOCK = _BLOCK_BITS // 64

# Process full planes in chunks of this many tokens so the index arrays stay in the CPU cache.
_CHUNK_SIZE = 2**15


class BitPlane:
    """A packed bit vector with rank and select, indexed by a cumulative popcount per 512 bits."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._bytes = np.frombuffer(packed, np.uint8)
        self._blocks = self._bytes.view("<u8").reshape(-1, _WORDS_PER_BLOCK)

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Pack booleans in little-endian bit order, padding to a block boundary by at least a bit."""
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return popcounts.cumsum() - popcounts

    def unpacked(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as booleans."""
        return np.unpackbits(self._bytes, count=length, bitorder="little").view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._bytes[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        )
        words = self._blocks[block_idx] << (64 - prefix_bits).astype(np.uint64)
        return self._ones_before[block_idx] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = np.empty_like(ranks)
        for chunk in _runs(len(ranks)):
            block_idx = block_ranks.searchsorted(ranks[chunk], side="right") - 1
            unique_blocks, inverse = np.unique(block_idx, return_inverse=True)
            bits = np.unpackbits(
                self._blocks[unique_blocks].view(np.uint8), bitorder="little"
            )
            matches = np.flatnonzero(bits == bit)
            match_idx = (
                matches.searchsorted(inverse * _BLOCK_BITS)
                + ranks[chunk]
                - block_ranks[block_idx]
            )
            positions[chunk] = (
                block_idx * _BLOCK_BITS + matches[match_idx] % _BLOCK_BITS
            )
        return positions


class WaveletMatrix:
    """``length`` tokens, encoded as indices into ``alphabet``, with one bit plane per code bit."""

    def __init__(self, length: int, alphabet: np.ndarray, planes: Sequence[BitPlane]):
        self.length = length
        self.alphabet = alphabet
        self.planes = planes

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Index token ids. Frequent tokens get low codes, so the upper planes compress well."""
        counts = np.zeros(ids.max(initial=0) + 1, dtype=np.int64)
        np.add.at(counts, ids, 1)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), dtype=np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))

        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = codes & 1 << shift != 0
            planes.append(BitPlane.of(bits))
            parts = product((~bits, bits), _runs(len(ids)))
            codes = np.concatenate(
                [codes[chunk].compress(mask[chunk]) for mask, chunk in parts]
            )
        return cls(len(ids), alphabet.astype(np.int32), planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            codes = codes << 1 | bits
            positions = self._descend(plane, bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        return len(
            self._bottom_range(token, start, self.length if stop is None else stop)
        )

    def locate(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        bottom_range = self._bottom_range(token, 0, self.length)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for plane, bit in reversed(self._path(token)) if bottom_range else ():
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def decode(self) -> np.ndarray:
        """Decode all tokens. Inverting the partitions in bulk is far cheaper than per-token access."""
        codes = np.zeros(self.length, dtype=np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked(self.length)
            codes[self._zeros(plane) :] |= 1 << shift
            remaining, codes = codes, np.empty_like(codes)
            for mask, chunk in product((~bits, bits), _runs(self.length)):
                (indices,) = mask[chunk].nonzero()
                codes[chunk][indices], remaining = (
                    remaining[: len(indices)],
                    remaining[len(indices) :],
                )
        return self.alphabet[codes]

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.rank(np.array([self.length]))[0])

    def _descend(
        self, plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        """Map the positions of tokens with the given bits to their positions in the next plane."""
        ones = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ones, positions - ones)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Pair each plane with the token's bit in it. The token must be in the alphabet."""
        code = int(np.argmax(self.alphabet == token))
        max_shift = len(self.planes) - 1
        return [
            (plane, code >> max_shift - level & 1)
            for level, plane in enumerate(self.planes)
        ]

    def _bottom_range(self, token: int, start: int, stop: int) -> range:
        """Map a token's occurrences in ``[start, stop)`` to a contiguous range below the last plane."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.clip([start, stop], 0, self.length)
        for plane, bit in self._path(token):
            bounds = self._descend(plane, bit, bounds)
        return range(*bounds)


def _runs(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    )
