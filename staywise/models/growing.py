"""Shared utilities for forests and boosting: binning, seeded sampling and histogram-based splits.

Trees grow one level per pass over the data (Panda et al., PLANET, VLDB 2009). Tasks aggregate
statistics by frontier node, feature and bin, and the totals determine the splits. During training,
thresholds are stored as bin indices.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from operator import itemgetter
from typing import NamedTuple, Protocol, Self

import numpy as np

from staywise.models.limits import validate_settings
from staywise.models.training import Folds, TrainingSet
from staywise.models.trees import LEAF, NODE_DTYPE
from staywise.operators.ranking import Quantiles, quantile_levels

DEFAULT_MAX_BINS = 64

# Bin count by feature for a group of features with few bin combinations. Their joint histogram
# costs no more to compute than the histogram of a single feature.
FeatureBundle = dict[int, int]


class SplitCriterion(Protocol):
    """A model family's split criterion. Arguments hold the summed statistics on the first axis."""

    def surplus(
        self, left: np.ndarray, right: np.ndarray, parent: np.ndarray
    ) -> np.ndarray:
        """Return the split gain minus the required minimum; non-positive for invalid splits."""

    def describe(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's value, weight and impurity."""


class Binning(NamedTuple):
    """Candidate split thresholds: one sorted row per feature, padded with infinity."""

    cuts: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet, max_bins: int = DEFAULT_MAX_BINS) -> Self:
        """Fit bins to exact quantiles, which unlike sampled ones do not depend on partitioning.

        Three quarters of the bins are equal-frequency. The rest split both tails at 1%, 0.5%, 0.2%,
        0.1% and so on, to isolate small groups of customers with extreme values.
        """
        tail = [
            Fraction((10, 5, 2)[i % 3], 10 ** (3 + i // 3))
            for i in range(max_bins // 8)
        ]
        body = quantile_levels(max_bins - 2 * len(tail))
        levels = tuple(
            sorted(
                {Fraction(0), *tail, *body, *(1 - level for level in tail), Fraction(1)}
            )
        )
        feature_cuts = [
            _cuts(quantiles, levels, max_bins)
            for quantiles in training.quantiles(levels)
        ]
        width = max(map(len, feature_cuts)) + 1
        return cls(
            np.array([row + [math.inf] * (width - len(row)) for row in feature_cuts])
        )

    @property
    def n_bins(self) -> int:
        """The maximum number of bins across all features."""
        return self.cuts.shape[1]

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return (self.cuts < math.inf).sum(axis=1) + 1

    def with_thresholds(self, nodes: np.ndarray) -> np.ndarray:
        """Return a copy of the nodes with bin indices converted to feature value thresholds."""
        nodes = nodes.copy()
        thresholds = self.cuts[nodes["feature"], nodes["threshold"].astype(int)]
        nodes["threshold"] = np.where(nodes["feature"] == LEAF, 0.0, thresholds)
        return nodes


def fit_by_binning[S](
    training: TrainingSet,
    models: Sequence[tuple[Folds, S]],
    fit_fn: Callable[
        [TrainingSet, Binning, Sequence[tuple[Folds, S]]], list[np.ndarray]
    ],
) -> list[np.ndarray]:
    """Fit the models, grouped by ``max_bins``, and return the nodes of each."""
    groups: dict[int, list[tuple[Folds, S]]] = {}
    for folds, settings in models:
        validate_settings(settings)
        training.class_sizes(folds)
        groups.setdefault(settings.max_bins, []).append((folds, settings))
    fitted = {}
    for max_bins, group in groups.items():
        fitted.update(
            zip(
                group,
                fit_fn(training, Binning.fit(training, max_bins), group),
                strict=True,
            )
        )
    return [fitted[model] for model in models]


def to_bins(cuts: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Convert each input to its bin index: the number of its feature's cuts below the value."""
    return np.array(
        [np.searchsorted(*feature) for feature in zip(cuts, inputs)], dtype=np.uint8
    )


def bundle_features(n_bins: Mapping[int, int], n_cells: int) -> list[FeatureBundle]:
    """Pack features into bundles using first-fit decreasing on their bin counts."""
    bundles: list[FeatureBundle] = [{} for _ in n_bins]
    for feature, size in sorted(n_bins.items(), key=itemgetter(1), reverse=True):
        candidates = (
            bundle
            for bundle in bundles
            if not bundle or math.prod(bundle.values()) * size <= n_cells
        )
        next(candidates)[feature] = size
    return [bundle for bundle in bundles if bundle]


def init_roots(tree_numbers: Iterable[int]) -> np.ndarray:
    """Create an unsplit root node for each tree."""
    return np.array(
        [(tree_no, 1, LEAF, 0, 0, 0, 0) for tree_no in tree_numbers], dtype=NODE_DTYPE
    )


def random_bits(*keys: int | np.ndarray) -> np.ndarray:
    """Hash the keys, broadcast against each other, into 64 deterministic pseudorandom bits."""
    # The increment, shifts and multipliers come from the SplitMix64 generator.
    bits = np.zeros(1, dtype=np.uint64)
    for key in keys:
        bits = bits + np.asarray(key).astype(np.uint64) + 0x9E3779B97F4A7C15
        bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
        bits ^= bits >> 31
    return bits


def row_draws(row_hashes: np.ndarray, tree_hashes: np.ndarray) -> np.ndarray:
    """Draw a uniform integer from 0 to 65,535 per row and tree, using multiply-shift hashing."""
    draws = row_hashes * (tree_hashes | 1)
    draws >>= 48
    return draws.view(np.int64)


def grow_level(
    nodes: np.ndarray,
    frontier_indices: np.ndarray,
    candidate_features: np.ndarray,
    histograms: np.ndarray,
    criterion: SplitCriterion,
) -> np.ndarray:
    """Apply the best valid split to each node in ``frontier_indices``, adding children as leaves.

    ``candidate_features`` lists the features considered for each frontier node. ``histograms``
    holds their sums, indexed by frontier node, candidate feature, statistic and bin.
    """
    left = np.moveaxis(histograms, 2, 0).cumsum(axis=-1, dtype=float)
    total = left[:, :, :1, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        net_gain = criterion.surplus(left, right, total)
    net_gain = net_gain.reshape(len(frontier_indices), math.prod(net_gain.shape[1:]))
    split_indices = np.flatnonzero(net_gain.max(axis=1) > 0)
    best_candidate, best_cut = np.divmod(
        net_gain.argmax(axis=1)[split_indices], histograms.shape[-1]
    )

    result = np.zeros(len(nodes) + 2 * len(split_indices), dtype=NODE_DTYPE)
    result[: len(nodes)] = nodes
    parents = frontier_indices[split_indices]
    children = np.arange(len(nodes), len(result))
    result["feature"][parents], result["threshold"][parents] = (
        candidate_features[split_indices, best_candidate],
        best_cut,
    )
    result["feature"][children] = LEAF
    result["tree_no"][children] = np.tile(nodes["tree_no"][parents], 2)
    result["node_no"][children] = np.add.outer(
        [0, 1], 2 * nodes["node_no"][parents]
    ).ravel()

    sums = [
        total[:, :, 0, 0],
        left[:, split_indices, best_candidate, best_cut],
        right[:, split_indices, best_candidate, best_cut],
    ]
    updated_indices = np.concatenate([frontier_indices, children])
    node_stats = criterion.describe(np.concatenate(sums, axis=1))
    for name, values in zip(["node_value", "node_weight", "impurity"], node_stats):
        result[name][updated_indices] = values
    return result.take(np.lexsort([result["node_no"], result["tree_no"]]))


def _cuts(
    quantiles: Quantiles, levels: Sequence[Fraction], max_bins: int
) -> list[float]:
    """Cut above each quantile and, up to ``max_bins``, around extreme and frequent values."""
    min_run, *inner_runs, max_run = map(quantiles.run_at, levels)
    cuts_by_rank = {run.before + run.size: run.value for run in [*inner_runs, min_run]}
    for run in [
        max_run,
        *(run for run in inner_runs if run.size * max_bins >= quantiles.n),
    ]:
        cuts_by_rank.setdefault(run.before, math.nextafter(run.value, -math.inf))
    cuts = [cut for rank, cut in cuts_by_rank.items() if 0 < rank < quantiles.n]
    return sorted(cuts[: max_bins - 1])
