"""Validate near-duplicate clusters against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from staywise.llm import components, similar_sets
from staywise.llm.minmax_hash import MinMaxHash
from staywise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from staywise.operators import joins
from staywise.sources.storage import create_small_df
from tests.llm.corpus import (
    VOCABULARY,
    make_edge_case_documents,
    make_prose,
    make_documents_df,
    split_words,
)
from tests.support import session_setting


def shingle_set(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(n_nodes, edges):
    """Return the connected component of each node in ``range(n_nodes)`` as a set."""
    groups = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    return groups


def cluster_by_similarity(sets):
    pairs = combinations(enumerate(sets), 2)
    overlaps = ((i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in pairs)
    edges = [
        (i, j)
        for i, j, overlap, total in overlaps
        if overlap and 100 * overlap >= 80 * (total - overlap)
    ]
    return find_connected_components(len(sets), edges)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_near_duplicate_documents():
    """Generate edge-case rows and documents with varying degrees of overlap.

    About a third are duplicates. The rest include edited variants of one text, a chain of
    overlapping windows, texts that share a passage and a pair at 80% Jaccard similarity.
    """
    rng = random.Random(2)
    duplicate_text, base_text, shared_passage = (make_prose(rng, 100) for _ in range(3))
    chain_words = [f"w{i}" for i in range(400)]
    texts = [
        *[duplicate_text, duplicate_text.upper().replace("É", "é")] * 100,
        *(apply_random_edits(rng, base_text, rng.randrange(9)) for _ in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{shared_passage} {make_prose(rng, rng.randrange(5, 40))}"
            for _ in range(150)
        ),
        *(make_prose(rng, 50) for _ in range(40)),
        "a b c d e",
        "a b c d e f",
    ]
    rng.shuffle(texts)
    return [*make_edge_case_documents(), *enumerate(texts, start=1_000)]


@pytest.mark.parametrize(
    ("size", "broadcast_bytes"), [(2, joins.BROADCAST_BYTES), (5, 0)]
)
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, size, broadcast_bytes):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    ids, texts = zip(*make_near_duplicate_documents())
    sets = [shingle_set(text, size) for text in texts]
    id_groups = [
        {ids[member] for member in group} - {None}
        for group in cluster_by_similarity(sets)
    ]
    min_ids = [min(group_ids, default=None) for group_ids in id_groups]
    expected = [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, sets, min_ids)
    ]
    actual = find_near_duplicates(
        make_documents_df(spark, zip(ids, texts)), MinMaxHash(size)
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_finds_edges_between_non_hub_nodes(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", 400)
    rng = random.Random(3)
    sets = [
        {-1},
        *(set(rng.sample(range(23), rng.randrange(13, 19))) for _ in range(150)),
    ]
    members_df = spark.range(len(sets)).selectExpr(
        "0L AS bucket", "id AS node", "0L AS hub"
    )
    shingles_df = create_small_df(
        spark, enumerate(map(sorted, sets)), "node long, shingles array<long>"
    )
    actual_df = similar_sets.find_similar_components(
        members_df, shingles_df, 80
    ).select("node", "component")
    expected = dict(enumerate(map(min, cluster_by_similarity(sets))))
    assert (
        dict(actual_df.collect()) == expected
        and len(set(expected.values())) < len(sets) - 5
    )


def test_skips_pairwise_comparison_when_sets_share_only_a_passage(spark, monkeypatch):
    def fail_on_compare(tile):
        raise AssertionError(f"{len(tile)} sets were compared")

    monkeypatch.setattr(similar_sets, "_bridge_finder", lambda _: fail_on_compare)
    shingles_expr = (
        "concat(sequence(-85L, -1L), sequence(15 * id, 15 * id + 14)) AS shingles"
    )
    shingles_df = spark.range(2_000).selectExpr("id AS node", shingles_expr)
    members_df = shingles_df.selectExpr("0L AS bucket", "node", "0L AS hub")
    actual_df = similar_sets.find_similar_components(members_df, shingles_df, 80)
    assert actual_df.filter("node = component").count() == 2_000


def test_connected_components_can_span_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CONTRACTION", 5)
    nodes = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(nodes[:24], nodes[1:25]),
        *((nodes[59], n) for n in nodes[30:]),
        (nodes[0],) * 2,
    ]
    edges_df = create_small_df(spark, edges * 2, "x long, y long").repartition(8)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual_df = components.connected_components(edges_df)
    expected = [
        (node, min(group))
        for node, group in enumerate(find_connected_components(60, edges))
    ]
    assert sorted(actual_df.collect()) == [
        (node, min_node) for node, min_node in expected if node != min_node
    ]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(odd):
    deduped_df = drop_near_duplicates(odd)
    texts = [row.text for row in deduped_df.collect()]
    assert deduped_df.columns == odd.columns
    assert len(texts) == len(set(texts))
    assert set(texts) == {text for _, text in make_edge_case_documents()} - {"ONE"}


def test_empty_input_returns_no_clusters(empty):
    assert find_near_duplicates(empty).collect() == []


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHash()
    rng = np.random.default_rng(5)
    unions = rng.integers(2**63, size=(3_000, 5))
    left, right = (
        hasher.signatures(list(sets)) for sets in (unions[:, :4], unions[:, 1:])
    )
    estimates = (left == right).mean(axis=(1, 2))
    assert estimates.mean() == pytest.approx(0.6, abs=0.003)
    assert estimates.var() < 0.85 * 0.6 * 0.4 / left[0].size
    assert hasher.miss_probability() < 3e-6
