"""Test that sketch decoding (peeling) recovers the exact paragraph diff between two versions."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from staywise.llm.paragraph_sketch import (
    compare_fingerprints,
    compare_texts,
    fingerprint,
    paragraph_digests,
)
from staywise.sources.storage import create_small_df
from tests.llm.corpus import make_edge_case_texts, make_prose


def count_paragraphs(text):
    return Counter(
        filter(None, (line.strip(" \t\r\v\f") for line in (text or "").split("\n")))
    )


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(6)
    lines = [make_prose(rng, 9) for _ in range(2_500)]
    version_pairs = [
        ("\n".join(lines[:2_000]), "\n".join(lines[n : 2_000 + n]))
        for n in (0, 2, 30, 500)
    ]
    return create_small_df(spark, version_pairs, "old string, new string")


def test_diff_and_similarity_are_exact(spark, versions):
    pairs_df = create_small_df(
        spark,
        product(make_edge_case_texts(), make_edge_case_texts()[:-1]),
        "old string, new string",
    )
    columns = [*map(paragraph_digests, pairs_df.columns), compare_texts("old", "new")]
    for old, new, old_digests, new_digests, diff in (
        versions.union(pairs_df).select("*", *columns).collect()
    ):
        old = count_paragraphs(old)
        new = count_paragraphs(new)
        assert diff.removed == sorted(set(old_digests) - set(new_digests))
        assert diff.added == sorted(set(new_digests) - set(old_digests))
        assert (len(diff.removed), len(diff.added)) == (
            (old - new).total(),
            (new - old).total(),
        )
        assert diff.likeness == (
            (old & new).total() / (old | new).total() if old or new else 1
        )


def test_sketch_size_scales_with_diff_size_not_text_length(versions):
    fingerprint_diff_col = compare_fingerprints(fingerprint("old"), fingerprint("new"))
    text_diffs, fingerprint_diffs = zip(
        *versions.select(compare_texts("old", "new"), fingerprint_diff_col).collect()
    )
    for diff, n_differing in zip(text_diffs, [0, 4, 60, 1_000], strict=True):
        assert n_differing < diff.cells <= max(24, 4 * n_differing)
    assert fingerprint_diffs == (*text_diffs[:2], None, None)


def test_fingerprints_match_iff_paragraphs_match(odd, empty):
    rows = odd.select("text", fingerprint()).collect()
    for (text_a, sketch_a), (text_b, sketch_b) in product(rows, repeat=2):
        assert len(sketch_a) == 512 and (sketch_a == sketch_b) == (
            count_paragraphs(text_a) == count_paragraphs(text_b)
        )
    assert empty.select(fingerprint(), compare_texts("text", "text")).collect() == []


def test_comparison_is_null_for_missing_corrupt_or_incompatible_fingerprint(versions):
    # Simulate a corrupted fingerprint.
    corrupted = F.overlay(fingerprint("old"), F.lit("é"), 7)
    invalid_cols = F.lit(None), corrupted, fingerprint("old", width=4)
    actual_df = versions.select(
        *(compare_fingerprints(fingerprint("old"), col) for col in invalid_cols)
    )
    assert set(actual_df.collect()) == {(None, None, None)}
