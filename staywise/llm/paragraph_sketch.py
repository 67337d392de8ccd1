"""Document fingerprints for recovering the paragraph-level diff between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests (Eppstein et al.,
What's the Difference?, SIGCOMM 2011). It has a fixed size. Subtracting two tables cancels their
shared digests, and the difference can be decoded by peeling if it is small relative to the table.

A paragraph is a non-blank line with surrounding whitespace stripped. Each occurrence of a repeated
paragraph gets a distinct digest, but paragraph order is ignored.
"""

import base64
import re
from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from staywise.llm import ragged
from staywise.llm.batches import map_texts, record
from staywise.llm.hashing import mix64

# Each digest maps to one cell per subtable. The default width recovers about a dozen differences.
NUM_HASHES = 3
DEFAULT_WIDTH = 8

_CELL_DTYPE = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
_DIFF_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, likeness: double, cells: int>"
)


class _PeelResult(NamedTuple):
    """Recovered digests with their sketch's row index and sign (1 if removed, -1 if added)."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray


def paragraph_digests(text: Column | str = "text") -> Column:
    """Return a text's paragraph digests in order, for mapping recovered digests to paragraphs."""
    return map_texts(_hash_paragraphs, "array<long>", text)


def fingerprint(text: Column | str = "text", width: int = DEFAULT_WIDTH) -> Column:
    """Encode a text's IBLT as ``64 * width`` Base64 characters. Null and blank texts encode identically."""

    def encode(texts: pa.Array) -> list[bytes]:
        return [
            base64.b64encode(sketch.tobytes())
            for sketch in _build_sketches(_hash_paragraphs(texts), width)
        ]

    return map_texts(encode, "string", text)


def compare_fingerprints(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Compute the same diff as :func:`compare_texts` using only stored fingerprints.

    The result is null if the difference is too large to decode, or if either fingerprint is null,
    corrupt or built with a different ``width``.
    """
    fingerprint_pattern = re.compile(f"[A-Za-z0-9+/]{{{64 * width}}}")

    def compare(*columns: pa.Array) -> pa.Array:
        pairs = list(zip(*(column.to_pylist() for column in columns)))
        valid_mask = np.array(
            [all(map(fingerprint_pattern.fullmatch, pair)) for pair in pairs]
        )
        encoded = "".join(
            "".join(pair) for pair, is_valid in zip(pairs, valid_mask) if is_valid
        )
        sketches = np.frombuffer(base64.b64decode(encoded), _CELL_DTYPE).reshape(
            -1, 2, NUM_HASHES * width
        )
        diffs, is_decoded = _diff_sketches(sketches[:, 0], sketches[:, 1])
        diff_indices = np.where(valid_mask, valid_mask.cumsum() - 1, -1)
        return diffs.take(
            pa.array(diff_indices, mask=~np.append(is_decoded, False)[diff_indices])
        )

    return map_texts(compare, _DIFF_SCHEMA, old, new)


def compare_texts(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Return the ``removed`` and ``added`` paragraph digests and the ``likeness`` of two texts.

    Whenever decoding fails, both tables are rebuilt at twice the size; ``cells`` is the size that
    succeeded. ``likeness`` is the Jaccard similarity of the paragraph digests, or 1 if neither text
    has any paragraphs, as with null and empty texts.
    """
    return map_texts(partial(_reconcile, width), _DIFF_SCHEMA, old, new)


def _hash_paragraphs(texts: pa.Array) -> pa.ListArray:
    digests, offsets = [], [0]
    for text in texts.cast(pa.large_binary()).to_pylist():
        occurrences = Counter()
        for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
            digests.append(
                xxhash.xxh3_64_intdigest(paragraph, seed=occurrences[paragraph])
            )
            occurrences[paragraph] += 1
        offsets.append(len(digests))
    return ragged.to_lists(np.array(digests, dtype=np.uint64).view(np.int64), offsets)


def _reconcile(width: int, old: pa.Array, new: pa.Array) -> pa.StructArray:
    digest_columns = _hash_paragraphs(old), _hash_paragraphs(new)
    pending, decoded_rows, results = np.arange(len(old)), [], []
    while len(pending):
        diffs, is_decoded = _diff_sketches(
            *(_build_sketches(column.take(pending), width) for column in digest_columns)
        )
        decoded_rows.append(pending[is_decoded])
        results.append(diffs.filter(is_decoded))
        pending, width = pending[~is_decoded], 2 * width
    return pa.concat_arrays(results).take(np.concatenate(decoded_rows).argsort())


def _build_sketches(digest_lists: pa.ListArray, width: int) -> np.ndarray:
    """Build one IBLT per digest list, each stored as a row of cells."""
    digests, offsets = ragged.from_lists(digest_lists)
    sketches = np.zeros((len(digest_lists), NUM_HASHES * width), dtype=_CELL_DTYPE)
    _insert_digests(
        sketches, ragged.offsets_to_row_ids(offsets), digests.view(np.uint64), 1
    )
    return sketches


def _insert_digests(
    sketches: np.ndarray,
    row_ids: np.ndarray,
    digests: np.ndarray,
    signs: np.ndarray | int,
) -> None:
    width = sketches.shape[1] // NUM_HASHES
    checksums = _compute_checksums(digests)
    for hash_index in range(NUM_HASHES):
        cell_indices = row_ids, hash_index * width + (
            mix64(digests, hash_index) % width
        ).view(np.int64)
        np.add.at(sketches["count"], cell_indices, signs)
        np.bitwise_xor.at(sketches["digest"], cell_indices, digests)
        np.bitwise_xor.at(sketches["check"], cell_indices, checksums)


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests, NUM_HASHES).astype(np.uint32)


def _peel(sketches: np.ndarray) -> _PeelResult:
    """Decode sketches in place by removing digests from pure (single-entry) cells until none remain."""
    recovered = []
    for _ in range(sketches.shape[1] + 1):
        row_ids, cell_ids = np.nonzero(np.abs(sketches["count"]) == 1)
        candidates = sketches[row_ids, cell_ids]
        is_pure = candidates["check"] == _compute_checksums(candidates["digest"])
        entries = np.stack(
            [row_ids, candidates["digest"].view(np.int64), candidates["count"]]
        )
        recovered.append(np.unique(entries[:, is_pure], axis=1))
        if not is_pure.any():
            break
        row_ids, digests, signs = recovered[-1]
        _insert_digests(sketches, row_ids, digests.view(np.uint64), -signs)
    entries = np.hstack(recovered)
    return _PeelResult(*entries[:, np.lexsort(entries[::-1])])


def _diff_sketches(
    old: np.ndarray, new: np.ndarray
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the diff for each pair of sketches and a mask of the pairs that were fully decoded."""
    residual = old.copy()
    residual["count"] -= new["count"]
    residual["digest"] ^= new["digest"]
    residual["check"] ^= new["check"]
    peeled = _peel(residual)

    def filter_by_sign(sign: int) -> pa.ListArray:
        mask = peeled.signs == sign
        offsets = peeled.rows[mask].searchsorted(np.arange(len(old) + 1))
        return ragged.to_lists(peeled.digests[mask], offsets)

    removed = filter_by_sign(1)
    added = filter_by_sign(-1)
    n_old = old["count"].sum(axis=1) // NUM_HASHES
    n_shared = n_old - removed.value_lengths()
    n_union = n_old + added.value_lengths()
    similarity = np.divide(n_shared, n_union, out=np.ones(len(old)), where=n_union > 0)
    n_cells = np.full(len(old), old.shape[1])
    is_decoded = (residual == np.zeros(1, dtype=_CELL_DTYPE)).all(axis=1)
    return (
        record(removed=removed, added=added, likeness=similarity, cells=n_cells),
        is_decoded,
    )
