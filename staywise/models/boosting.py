"""Regularised second-order gradient boosting on log loss (Chen and Guestrin, KDD 2016).

MLlib's boosted trees are first-order and have neither the leaf regularisation nor a minimum split
gain. Here each scan of the rows grows one level of the current tree of every model in a search.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate, batched, product
from typing import NamedTuple

import numpy as np

from staywise.functions.arrays import take_unchecked, sigmoid
from staywise.models.blocks import Block, CachedBlocks
from staywise.models.growing import (
    DEFAULT_MAX_BINS,
    Binning,
    FeatureBundle,
    bundle_features,
    fit_by_binning,
    grow_level,
    random_bits,
    init_roots,
    row_draws,
    to_bins,
)
from staywise.models.training import Folds, GridFit, TrainingSet
from staywise.models.trees import (
    LEAF,
    BoostedTrees,
    accumulate_leaf_values,
    find_leaf_indices,
)

# Cache margins with the rows at this interval, so a scan only applies the trees completed since.
_SCANS_PER_MEMO = 24

# Memory budgets that cap how many models train concurrently: one for cached margins, at 4 bytes
# per row, and one for the histograms of a tree level on the driver.
_MEMO_BYTES_PER_CORE = 512 * 2**20
_LEVEL_BYTES = 128 * 2**20

# Gradients and Hessians are rounded to multiples of this, so their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-20


class BoostingSettings(NamedTuple):
    """Boosting hyperparameters. ``gamma`` is the gain a split must exceed, and ``min_child_weight``
    is the minimum Hessian sum in each child. ``reg_alpha`` and ``reg_lambda`` are the L1 and L2
    penalties on leaf values. Each tree is trained on a random ``subsample`` of the rows. Each
    feature is discretised into at most ``max_bins`` bins."""

    n_estimators: int = 100
    max_depth: int = 2
    learning_rate: float = 0.3
    subsample: float = 0.5
    gamma: float = 30.0
    reg_alpha: float = 3.0
    reg_lambda: float = 3.0
    min_child_weight: float = 1.0
    seed: int = 0
    max_bins: int = DEFAULT_MAX_BINS


class _RegularisedLoss(NamedTuple):
    """A split criterion that scores nodes by their gradient and Hessian sums."""

    settings: BoostingSettings

    def surplus(
        self, left: np.ndarray, right: np.ndarray, parent: np.ndarray
    ) -> np.ndarray:
        is_valid = np.minimum(left[1], right[1]) >= max(
            self.settings.min_child_weight, _QUANTIZATION_STEP
        )
        gain = self._merit(left) + self._merit(right) - self._merit(parent)
        return np.where(is_valid, gain - self.settings.gamma, 0.0)

    def describe(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        newton_step = -self._shrunk(sums[0]) / np.maximum(
            sums[1] + self.settings.reg_lambda, _QUANTIZATION_STEP
        )
        return (
            self.settings.learning_rate * newton_step,
            sums[1],
            np.zeros_like(newton_step),
        )

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return self._shrunk(sums[0]) ** 2 / (sums[1] + self.settings.reg_lambda)

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return np.sign(gradient) * np.maximum(
            np.abs(gradient) - self.settings.reg_alpha, 0
        )


class _BoostingStep(NamedTuple):
    """A model's state for one scan: its current ``tree`` and ``recent`` trees not yet in the memo."""

    job: int
    folds: Folds
    settings: BoostingSettings
    recent: np.ndarray
    tree: np.ndarray

    def open_at(self) -> np.ndarray:
        """Return the indices of the frontier nodes, those on the tree's deepest level."""
        return np.flatnonzero(self.tree["node_no"] >= 2 ** _tree_depth(self.tree))

    def counted_at(self) -> np.ndarray:
        """Return the nodes to build histograms for: the root, or each pair's lower-weight sibling."""
        frontier = self.open_at()
        if len(frontier) == 1:
            return frontier
        return frontier[::2] + self.tree["node_weight"][frontier].reshape(-1, 2).argmin(
            axis=1
        )


def fit(training: TrainingSet, settings: BoostingSettings) -> BoostedTrees:
    """Fit one model on the full training set."""
    (nodes,) = fit_by_binning(
        training, [(training.folds, settings)], _fit_boosted_models
    )
    return BoostedTrees(training.features, nodes)


def fit_grid(
    training: TrainingSet, grid: Sequence[BoostingSettings], subsets: Sequence[Folds]
) -> list[GridFit]:
    """Fit every candidate in the grid on each subset of folds."""
    models = fit_by_binning(training, list(product(subsets, grid)), _fit_boosted_models)
    return [
        GridFit(partial(_predict, subset_models), range(len(grid)))
        for subset_models in batched(models, len(grid))
    ]


def _fit_boosted_models(
    training: TrainingSet,
    binning: Binning,
    models: Sequence[tuple[Folds, BoostingSettings]],
) -> list[np.ndarray]:
    """Train several models on the same binned rows and return each model's nodes."""
    bundles = bundle_features(dict(enumerate(binning.sizes.tolist())), n_cells=2**8)
    n_rows = max(training.size(folds) for folds, _ in models)
    max_frontier_size = 2 ** (max(settings.max_depth for _, settings in models) - 1)
    max_concurrent = min(
        _MEMO_BYTES_PER_CORE * training.cores // (4 * n_rows),
        _LEVEL_BYTES // (max_frontier_size * binning.cuts.size * 2 * 8),
    )
    nodes_by_job = {}
    with CachedBlocks(
        training, len(models), partial(_compute_bundled_bins, binning.cuts, bundles)
    ) as blocks:
        for model_batch in batched(enumerate(models), max(1, max_concurrent)):
            nodes_by_job |= _boost_level_wise(
                blocks, dict(model_batch), bundles, binning.cuts.shape
            )
    return [binning.with_thresholds(nodes) for nodes in nodes_by_job.values()]


def _boost_level_wise(
    blocks: CachedBlocks,
    models: Mapping[int, tuple[Folds, BoostingSettings]],
    bundles: Sequence[FeatureBundle],
    cuts_shape: tuple[int, int],
) -> dict[int, np.ndarray]:
    """Grow one tree level per model per scan, starting a model's next tree when one completes."""
    sizes = [math.prod(bundle.values()) for bundle in bundles]
    build_histograms = partial(_sum_derivatives, sizes)
    unbundle = partial(_unbundle_histograms, bundles, cuts_shape)
    no_trees = init_roots([])
    steps = {
        job_id: _BoostingStep(job_id, *model, no_trees, init_roots([1]))
        for job_id, model in models.items()
    }
    completed_trees = dict.fromkeys(models, no_trees)
    parent_histograms = {}
    n_scans = 0
    while steps:
        job_bytes = (
            max(len(step.counted_at()) for step in steps.values()) * sum(sizes) * 2 * 8
        )
        for job_id, histograms in blocks.reduce(
            steps, build_histograms, unbundle, job_bytes
        ).items():
            step = steps.pop(job_id)
            if job_id in parent_histograms:
                histograms = _add_sibling_histograms(
                    step, histograms, parent_histograms.pop(job_id)
                )
            tree = _split_level(step, histograms)
            if _tree_depth(step.tree) < _tree_depth(tree) < step.settings.max_depth:
                steps[job_id] = step._replace(tree=tree)
                parent_histograms[job_id] = histograms[
                    tree["feature"][step.open_at()] != LEAF
                ]
                continue
            completed_trees[job_id] = np.concatenate(
                [completed_trees[job_id], tree], dtype=tree.dtype
            )
            if (tree_no := int(tree["tree_no"][0])) < step.settings.n_estimators:
                recent_trees = np.concatenate([step.recent, tree], dtype=tree.dtype)
                steps[job_id] = step._replace(
                    recent=recent_trees, tree=init_roots([tree_no + 1])
                )

        n_scans += 1
        if n_scans % _SCANS_PER_MEMO == 0:
            blocks.remember(steps, _compute_margin_memo)
            steps = {
                job_id: step._replace(recent=no_trees) for job_id, step in steps.items()
            }
    return completed_trees


def _tree_depth(tree: np.ndarray) -> int:
    return int(tree["node_no"][-1]).bit_length() - 1


def _compute_bundled_bins(
    cuts: np.ndarray, bundles: Sequence[FeatureBundle], inputs: np.ndarray
) -> np.ndarray:
    """Return a row of bin indices per feature, followed by a row of joint indices per bundle."""
    bins = to_bins(cuts, inputs)
    joint_bins = [
        np.ravel_multi_index(bins[list(bundle)], list(bundle.values()))
        for bundle in bundles
    ]
    return np.vstack([bins, np.array(joint_bins, dtype=np.uint8)])


def _compute_margin_memo(block: Block, step: _BoostingStep) -> np.ndarray:
    return _compute_margins(block.around(step.folds), step)


def _compute_margins(
    block: Block, step: _BoostingStep, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the cached margins plus the recent trees' output, for ``rows`` or for all rows."""
    cached_margins = block.memo.get(step.job)
    if cached_margins is None:
        cached_margins = np.zeros(len(block.label), dtype=np.float32)
    margins = (
        cached_margins.copy() if rows is None else take_unchecked(cached_margins, rows)
    )
    return accumulate_leaf_values(margins, step.recent, block.inputs, rows)


def _sum_derivatives(
    sizes: Sequence[int], block: Block, step: _BoostingStep
) -> np.ndarray:
    """Build a block's histograms over the tree's subsample, by node and joint bin of each bundle.

    The gradient and Hessian are packed into one complex number so a single pass accumulates both.
    """
    block = block.around(step.folds)
    node_indices = step.counted_at().tolist()
    histograms = np.zeros((len(node_indices), sum(sizes)), dtype=complex)
    if not len(block.label):
        return histograms

    tree_bits = random_bits(step.settings.seed, step.tree["tree_no"][0])
    in_sample = row_draws(block.token, tree_bits) < round(
        step.settings.subsample * 2**16
    )
    in_sample &= block.in_folds(step.folds)
    leaf_indices = find_leaf_indices(step.tree, block.inputs)
    for node_idx, histogram in zip(node_indices, histograms):
        (rows,) = (
            in_sample if len(step.tree) == 1 else in_sample & (leaf_indices == node_idx)
        ).nonzero()
        probs = sigmoid(_compute_margins(block, step, rows))
        derivatives = np.empty(len(rows), dtype=complex)
        derivatives.real = (
            np.rint((probs - take_unchecked(block.label, rows)) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )
        derivatives.imag = (
            np.rint(probs * (1 - probs) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        )
        for offset, joint_bins in zip(
            accumulate(sizes, initial=0), block.inputs[-len(sizes) :]
        ):
            np.add.at(histogram[offset:], take_unchecked(joint_bins, rows), derivatives)
    return histograms


def _unbundle_histograms(
    bundles: Sequence[FeatureBundle],
    cuts_shape: tuple[int, int],
    _: _BoostingStep,
    cells: np.ndarray,
) -> np.ndarray:
    """Marginalise the joint histograms into an array of shape (node, feature, derivative, bin)."""
    histograms = np.zeros((len(cells), *cuts_shape), dtype=complex)
    for bundle in bundles:
        n_cells = math.prod(bundle.values())
        joint = cells[:, :n_cells]
        cells = cells[:, n_cells:]
        for feature, n_bins in bundle.items():
            joint = joint.reshape(len(histograms), n_bins, -1)
            histograms[:, feature, :n_bins], joint = joint.sum(axis=2), joint.sum(
                axis=1
            )
    return np.stack([histograms.real, histograms.imag], axis=2)


def _add_sibling_histograms(
    step: _BoostingStep, computed: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Return all frontier histograms, deriving each missing one as its parent minus its sibling."""
    indices = step.counted_at() - step.open_at()[0]
    histograms = np.empty((2 * len(computed), *computed.shape[1:]))
    histograms[indices], histograms[indices ^ 1] = computed, parents - computed
    return histograms


def _split_level(step: _BoostingStep, histograms: np.ndarray) -> np.ndarray:
    all_features = np.broadcast_to(np.arange(histograms.shape[1]), histograms.shape[:2])
    criterion = _RegularisedLoss(step.settings)
    return grow_level(step.tree, step.open_at(), all_features, histograms, criterion)


def _predict(models: Sequence[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    margins = [
        accumulate_leaf_values(np.zeros(inputs.shape[1]), nodes, inputs)
        for nodes in models
    ]
    return sigmoid(np.array(margins))
