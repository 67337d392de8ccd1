"""Tests that random forest histograms are exact and avoid redundant work and data transfer."""

import numpy as np

from staywise.models import blocks, bootstrap, forest, growing
from tests.test_fit_bounds import make_random_block

CRITERION = forest._GiniImpurity(forest.ForestSettings(), np.ones(2))


def test_low_cardinality_features_share_one_row_sort(monkeypatch):
    block = make_random_block(6_000, 5, 64, 2)
    cardinalities = [64, 2, 3, 1, 5]
    sort_sizes = []
    block.inputs[:] %= np.array(cardinalities, dtype=np.uint8)[:, None]

    def spy_runs(bins, n_bins, runs=bootstrap._runs):
        sort_sizes.append(len(bins))
        return runs(bins, n_bins)

    monkeypatch.setattr(bootstrap, "_runs", spy_runs)
    nodes = bootstrap.NodeGroup(
        [], np.zeros((35, 0), dtype=int), growing.random_bits(0, np.arange(35))
    )
    node_indices, features = np.divmod(np.arange(35 * 5), 5)

    histograms = bootstrap.Histograms(block, 64).count(nodes, node_indices, features)
    assert sum(sort_sizes) == 2 * 6_000
    for i, feature, counts in zip(node_indices, features, histograms, strict=True):
        flat_bins = (2 * block.fold + block.label) * 64 + block.inputs[feature]
        expected = np.bincount(
            flat_bins, forest.bootstrap_counts(block.token, 0, i), counts.size
        )
        np.testing.assert_array_equal(counts.ravel(), expected)


def test_forests_with_different_thresholds_draw_each_bootstrap_sample_once(monkeypatch):
    block = make_random_block(5_000, 4, 8, 1)
    roots = growing.init_roots(range(64))
    draw_counts = []
    frontiers = [
        forest._Frontier((0,), CRITERION, roots, np.tile([0, threshold], (64, 1)))
        for threshold in (2, 5)
    ]
    expected = np.concatenate(
        [
            forest._compute_block_histograms(8, block, [frontier])
            for frontier in frontiers
        ]
    )

    def spy_row_draws(row_hashes, tree_bits):
        draws = growing.row_draws(row_hashes, tree_bits)
        draw_counts.append(draws.size)
        return draws

    monkeypatch.setattr(bootstrap, "row_draws", spy_row_draws)
    np.testing.assert_array_equal(
        forest._compute_block_histograms(8, block, frontiers), expected
    )
    assert sum(draw_counts) == 64 * np.sum(block.inputs[0] <= 5)


def test_tasks_send_histograms_without_padding_bins(training, monkeypatch):
    payload_sizes = []

    def spy_reduce(
        cached_blocks,
        jobs,
        count_fn,
        split_fn,
        job_bytes,
        reduce=blocks.CachedBlocks.reduce,
    ):
        payload_sizes.extend(
            reduce(
                cached_blocks, jobs, count_fn, lambda _, sums: sums.size, job_bytes
            ).values()
        )
        return reduce(cached_blocks, jobs, count_fn, split_fn, job_bytes)

    monkeypatch.setattr(blocks.CachedBlocks, "reduce", spy_reduce)
    forest.fit(
        training, forest.ForestSettings(3, 1, max_features=len(training.features))
    )
    bin_edges = growing.Binning.fit(training).cuts
    assert (
        sum(payload_sizes)
        == 3 * 2 * (np.isfinite(bin_edges).sum() + len(bin_edges))
        < 3 * 2 * bin_edges.size
    )


def test_nodes_sample_only_rows_within_their_own_threshold(monkeypatch):
    block = make_random_block(5_000, 4, 8, 1)
    thresholds = np.tile([0, 2, 6], 32)
    draw_counts = []
    block.inputs[0] = np.maximum(block.inputs[0], 1)
    paths = np.column_stack([np.zeros_like(thresholds), thresholds])
    frontier = forest._Frontier((0,), CRITERION, growing.init_roots(range(96)), paths)
    expected = np.concatenate(
        [
            forest._compute_block_histograms(8, block, [frontier.part([i])])
            for i in range(96)
        ]
    )

    def spy_row_draws(row_hashes, tree_bits):
        draws = growing.row_draws(row_hashes, tree_bits)
        draw_counts.append(draws.size)
        return draws

    monkeypatch.setattr(bootstrap, "row_draws", spy_row_draws)
    np.testing.assert_array_equal(
        forest._compute_block_histograms(8, block, [frontier]), expected
    )
    assert sum(draw_counts) == np.sum(block.inputs[0] <= thresholds[:, None])
