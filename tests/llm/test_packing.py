"""Test that sequence packing is complete and gapless, and that lower bounds never exceed the optimum."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywise.llm import packing
from staywise.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from staywise.sources.storage import create_small_df
from tests.llm.corpus import ids_of, make_edge_case_documents, add_conflicting_columns


def brute_force_min_bins(lengths, capacity):
    """Return the minimum number of bins by trying every bin for every item."""
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in states
            for i, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, states))


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def count_gapless_sequences(rows, capacity):
    spans_by_sequence = defaultdict(list)
    for row in rows:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(spans_by_sequence)


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40))
def test_lower_bound_never_exceeds_optimum(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), max_size=8)), dtype=int
    )
    assert (
        lengths.sum() / capacity
        <= bin_count_lower_bound(lengths, capacity)
        <= brute_force_min_bins(lengths, capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 10, 5), ([60] * 6 + [45] * 4, 8)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bound > sum(lengths) / 100 + 1
    )


@given(st.lists(st.integers(1, 50), min_size=1))
def test_best_fit_decreasing_matches_reference(lengths):
    loads = np.bincount(best_fit_decreasing(np.array(lengths), 50), weights=lengths)
    assert sorted(loads) == reference_best_fit(lengths, 50)


def test_cross_partition_exchange_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(15, 60, size=1_200).tolist()
    pieces_df = add_conflicting_columns(
        create_small_df(spark, enumerate(lengths), "doc_id long, length long")
    )
    sequence_counts = []
    for rounds in (0, 3):
        packed_df, certificates_df = packing.pack_pieces(
            pieces_df, 100, 60, exchange_rounds=rounds
        )
        rows = packed_df.collect()
        assert sorted((row.doc_id, row.length) for row in rows) == list(
            enumerate(lengths)
        )
        assert {(row.item, row.bin, row["a.b"]) for row in rows} == {("extra",) * 3}
        sequence_counts.append(count_gapless_sequences(rows, 100))
        for partition, n_pieces, n_sequences, bound in certificates_df.collect():
            partition_rows = [row for row in rows if row.sequence_id >> 32 == partition]
            assert (n_pieces, n_sequences) == (
                len(partition_rows),
                len({row.sequence_id for row in partition_rows}),
            )
            assert (
                n_sequences
                >= bound
                == bin_count_lower_bound(
                    np.array([row.length for row in partition_rows]), 100
                )
            )
    assert sequence_counts[1] < sequence_counts[0]


def test_splits_only_long_documents_and_preserves_all_tokens(
    odd, tokenizer_path, library_ids
):
    packed_df = packing.pack_pieces(
        packing.chunk_documents(odd, tokenizer_path, 0, 41), 41
    ).pieces
    rows = packed_df.collect()
    documents = [
        (doc_id, [*library_ids(text), 0]) for doc_id, text in make_edge_case_documents()
    ]
    assert 41 in {len(ids) for _, ids in documents}
    assert Counter(
        (row.doc_id, row.piece, row.start, *ids_of(row.ids)) for row in rows
    ) == Counter(
        (doc_id, start // 41, start, *ids[start : start + 41])
        for doc_id, ids in documents
        for start in range(0, len(ids), 41)
    )

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(rows, 41)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert ids_of(sequence.ids)[row.offset :][: row.length] == ids_of(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input_returns_no_sequences(empty, tokenizer_path):
    packed_df, certificates_df = packing.pack_pieces(
        packing.chunk_documents(empty, tokenizer_path, 0, 8), 8
    )
    assert packed_df.collect() == certificates_df.collect() == []


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces do not have a length from 1 to 8"):
        packing.pack_pieces(
            create_small_df(spark, [(None,), (0,), (8,), (9,)], "length int"), 8
        )
