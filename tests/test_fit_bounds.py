"""Tests that training tasks use bounded memory and skip rows that cannot affect the result."""

import numpy as np
import pytest

from staywise.models import (
    blocks,
    boosting,
    bootstrap,
    families,
    forest,
    growing,
    held_out,
    newton,
)
from staywise.models.training import GridFit, TrainingSet
from staywise.models.trees import LEAF, NODE_DTYPE, accumulate_leaf_values
from tests.support import session_setting


def make_random_block(n_rows, n_features, n_bins, n_folds):
    rng = np.random.default_rng(0)
    fold, label = np.divmod(np.sort(rng.integers(2 * n_folds, size=n_rows)), 2)
    inputs = rng.integers(n_bins, size=(n_features, n_rows), dtype=np.uint8)
    row_hash = rng.integers(2**64, size=n_rows, dtype=np.uint64)
    return blocks.Block(
        inputs, label.astype(np.uint8), fold.astype(np.uint16), row_hash, {}
    )


def test_memo_size_per_task_does_not_grow_with_job_count(training, monkeypatch):
    max_bytes = 3 * 8 * training.size()
    monkeypatch.setattr(blocks, "BLOCK_BYTES", max_bytes)
    jobs = {job: job for job in range(10 * training.cores)}

    def sum_memo_and_flag_oversized(block, job):
        memo_bytes = sum(array.nbytes for array in block.memo.values())
        return np.array([block.memo[job].sum(), memo_bytes > max_bytes])

    with blocks.CachedBlocks(training, len(jobs), np.asarray) as cached_blocks:
        cached_blocks.remember(jobs, lambda block, job: np.full(len(block.label), job))
        del jobs[0]
        cached_blocks.remember(jobs, lambda block, job: block.memo[job] + 1)
        del jobs[1]
        actual = cached_blocks.reduce(
            jobs, sum_memo_and_flag_oversized, lambda _, sums: sums.tolist(), 16
        )
    assert actual == {job: [(job + 1) * training.size(), 0] for job in jobs}


def test_cached_blocks_restores_arrow_batch_size_config(spark, training):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_setting(spark, conf_key, "50000000"):
        with blocks.CachedBlocks(training, 1, np.asarray):
            assert int(spark.conf.get(conf_key)) <= blocks.BLOCK_BYTES
        assert spark.conf.get(conf_key) == "50000000"


def test_boosting_aggregates_only_one_node_per_sibling_pair(training, monkeypatch):
    node_counts = []

    def spy_reduce(cached_blocks, steps, *args, reduce=blocks.CachedBlocks.reduce):
        sums = reduce(cached_blocks, steps, *args)
        node_counts.append((len(steps[0].open_at()), len(sums[0])))
        return sums

    monkeypatch.setattr(blocks.CachedBlocks, "reduce", spy_reduce)
    boosting.fit(
        training, boosting.BoostingSettings(1, 3, gamma=0, reg_alpha=0, reg_lambda=0)
    )
    assert node_counts == [(1, 1), (2, 1), (4, 2)]


@pytest.mark.parametrize(("n_rows", "n_bins"), [(300, 8), (300_000, 8), (9_000, 256)])
def test_nodes_with_different_thresholds_count_their_own_bootstrap_rows(n_rows, n_bins):
    block = make_random_block(n_rows, 3, n_bins, 2)
    n_nodes = 37
    block.inputs[2] = 0
    thresholds = np.random.default_rng(1).integers(n_bins, size=(n_nodes, 2))
    nodes = bootstrap.NodeGroup(
        [(0, 1), (1, 0)], thresholds, growing.random_bits(0, np.arange(n_nodes))
    )
    node_indices, features = np.divmod(np.arange(3 * n_nodes), 3)

    histograms = bootstrap.Histograms(block, n_bins).count(
        nodes, node_indices, features
    )
    for i, feature, counts in zip(node_indices, features, histograms, strict=True):
        in_node = (block.inputs[0] > thresholds[i, 0]) & (
            block.inputs[1] <= thresholds[i, 1]
        )
        flat_bins = (2 * block.fold + block.label) * n_bins + block.inputs[feature]
        expected = np.bincount(
            flat_bins, in_node * forest.bootstrap_counts(block.token, 0, i), counts.size
        )
        np.testing.assert_array_equal(counts.ravel(), expected)


def test_feature_is_binned_once_for_trees_sharing_the_same_rows(monkeypatch):
    call_counts = []

    def spy_bincount(*args, bincount=np.bincount, **kwargs):
        call_counts[-1] += 1
        return bincount(*args, **kwargs)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    criterion = forest._GiniImpurity(forest.ForestSettings(), np.ones(2))
    for n_trees in (50, 500):
        call_counts.append(0)
        frontier = forest._Frontier.at_depth(
            (0,), criterion, growing.init_roots(range(n_trees)), 0
        )
        forest._compute_block_histograms(
            8, make_random_block(5_000, 4, 8, 1), [frontier]
        )
    assert call_counts[0] == call_counts[1] < 50


def test_large_fold_is_scored_and_evaluated_in_chunks(spark, monkeypatch):
    columns = "id AS customerid", "int(id % 2) AS churn", "id / 1e6 AS score"
    held_out_set = TrainingSet.of(
        spark.range(1_000_000).selectExpr(*columns), ["score"]
    )

    def predict(inputs):
        if inputs.shape[1] > 50_000:
            raise MemoryError("too many rows are scored at once")
        return inputs

    def measure_with_size_check(runs, measure=held_out._measure_range):
        if sum(map(len, runs["ties"].to_pylist())) > 8 * 2**20:
            raise MemoryError("too many scores are measured at once")
        return measure(runs)

    monkeypatch.setattr(
        held_out, "_measure_range", lambda runs: measure_with_size_check(runs)
    )
    actual = held_out.compute_held_out_scores(
        held_out_set, [GridFit(predict, [0])], ["roc_auc"]
    )
    assert actual["roc_auc"] == [[pytest.approx(500_001 / 1_000_000, abs=1e-12)]]


@pytest.fixture(scope="module")
def wide(spark):
    """Return a wide training set (9 MB) with few enough rows for a single shard."""
    feature_names = [f"x{i}" for i in range(60)]
    feature_exprs = (
        f"hash(id, {i}) / 2e9 AS {name}" for i, name in enumerate(feature_names)
    )
    df = spark.range(19_000).selectExpr(
        "id AS customerid", "int(id % 2) AS churn", *feature_exprs
    )
    return TrainingSet.of(df, feature_names)


@pytest.mark.parametrize(
    ("model_type", "params"),
    [
        ("Logistic", {"class_weight": "balanced"}),
        ("Logistic", {}),
        ("SVM", {}),
    ],
)
def test_linear_fit_reads_all_rows_in_size_limited_blocks(
    wide, monkeypatch, model_type, params
):
    scan_stats = set()

    def count_rows_and_flag_oversized(block, _):
        return np.array([len(block.label), block.inputs.nbytes > 4 * 2**20])

    def spy_reduce(cached_blocks, *args, reduce=blocks.CachedBlocks.reduce):
        scan_stats.add(
            reduce(
                cached_blocks,
                {0: None},
                count_rows_and_flag_oversized,
                lambda _, sums: tuple(sums),
                16,
            )[0]
        )
        return reduce(cached_blocks, *args)

    monkeypatch.setattr(blocks.CachedBlocks, "reduce", spy_reduce)
    families.fit_model(wide, model_type, {"max_iter": 1, **params})
    assert scan_stats == {(wide.size(), 0)}


def test_average_precision_over_many_ranges_does_not_checkpoint(
    training, rows, monkeypatch
):
    monkeypatch.setattr(held_out, "SCORES_PER_RANGE", 20)
    monkeypatch.setattr(
        type(training.rows), "checkpoint", lambda _: pytest.fail("stored")
    )
    fits = [GridFit(lambda inputs: inputs[:2], [0, 1])] * 3
    actual = held_out.compute_held_out_scores(training, fits, ["average_precision"])[
        "average_precision"
    ]
    for (feature, fold), avg_precision in np.ndenumerate(actual):
        scores, is_positive = (
            rows.inputs[rows.fold == fold, feature],
            rows.label[rows.fold == fold] == 1,
        )
        expected = np.mean(
            [
                is_positive[scores >= threshold].mean()
                for threshold in scores[is_positive]
            ]
        )
        assert avg_precision == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("fold", [2, 7])
def test_linear_fit_processes_only_rows_in_its_fold(fold):
    block = make_random_block(10_000, 3, 8, 5)
    row_counts = []

    def spy_transform(inputs):
        row_counts.append(inputs.shape[1])
        return inputs

    job = newton.OptimisationProblem((fold,), (1.0, 1.0)), np.zeros(4)
    sums = newton._compute_loss_derivatives(spy_transform, block, job)
    assert sum(row_counts) == np.sum(block.fold == fold)
    assert len(sums) == 2 + 4 + 16 and sums[0] == pytest.approx(
        sum(row_counts) * np.log(2)
    )


def test_rows_are_converted_per_batch_before_packing_into_blocks(wide):
    def fill_with_batch_size(inputs):
        return np.full((1, inputs.shape[1]), inputs.shape[1])

    def count_rows_and_flag_oversized(block, _):
        return np.array([len(block.label), block.inputs.max() > 10_000])

    with blocks.CachedBlocks(wide, 1, fill_with_batch_size) as cached_blocks:
        actual = cached_blocks.reduce(
            {0: None}, count_rows_and_flag_oversized, lambda _, sums: tuple(sums), 16
        )
    assert actual == {0: (wide.size(), 0)}


def test_trees_with_the_same_split_read_the_feature_once():
    features_read = []

    class SpyArray(np.ndarray):
        def __getitem__(self, feature):
            features_read.append(feature)
            return np.asarray(self)[feature]

    stump = [(1, 0, 0.5, 0), (2, LEAF, 0, 1), (3, LEAF, 0, 2)]
    nodes = np.array(
        [(tree, *node, 0, 0) for tree in range(50) for node in stump], dtype=NODE_DTYPE
    )
    total = accumulate_leaf_values(
        np.zeros(3), nodes, np.array([[0, 0.5, 1]]).view(SpyArray)
    )
    assert total.tolist() == [50, 50, 100] and features_read == [0]


def test_python_worker_receives_one_full_block_per_batch(wide, monkeypatch):
    def load_with_size_check(*args, load=blocks._loaded):
        for batch in args[-1]:
            if batch.nbytes > 6 * 2**20:
                raise MemoryError("too many blocks are sent at once")
            yield from load(*args[:-1], [batch])

    monkeypatch.setattr(blocks, "_loaded", load_with_size_check)
    with blocks.CachedBlocks(wide, 1, np.asarray) as cached_blocks:
        actual = cached_blocks.reduce(
            {0: None}, lambda block, _: len(block.label), lambda _, n: n, 8
        )
    assert actual == {0: wide.size()}
