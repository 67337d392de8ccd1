"""Random forests (Breiman, 2001), training thousands of trees per pass over the data.

MLlib's implementation is unsuitable here. It merges sibling leaves that predict the same class,
which flattens the probabilities and drops those splits from the feature importances, and it stores
a bootstrap count per row and tree. Here the counts are recomputed from each row's hash token.

With histogram subtraction, only the smaller of two siblings has to be counted. The larger sibling's
histograms are the parent's minus the smaller one's, provided that the parent's were also computed
for the features sampled further down the tree.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched, pairwise, product
from typing import NamedTuple, Self

import numpy as np

from staywise.functions.arrays import take_unchecked
from staywise.models import bootstrap
from staywise.models.blocks import Block, CachedBlocks
from staywise.models.growing import (
    DEFAULT_MAX_BINS,
    Binning,
    fit_by_binning,
    grow_level,
    random_bits,
    init_roots,
    to_bins,
)
from staywise.models.limits import MAX_BINS, validate_settings
from staywise.models.training import Folds, GridFit, TrainingSet
from staywise.models.trees import LEAF, Forest, iter_leaf_assignments

# Number of frontier nodes per job, the unit of computation and shuffling.
_NODES_PER_JOB = 2048

# Block size multiplier. Deep nodes match few of a block's rows, so forests use larger blocks.
_BLOCK_SCALE = 3

# Minimum row count and fraction of features per split for histogram subtraction to be worthwhile.
_INHERITING_ROWS = 100_000
_HISTOGRAM_REUSE_FRACTION = 1 / 6

# If the parent histograms kept between levels would exceed this size, count every node directly.
_INHERITED_BYTES = 64 * 2**20

# Serialized parent histograms needed by each larger sibling, keyed by that sibling's node key.
_ParentHistograms = Mapping[int, bytes]


class ForestSettings(NamedTuple):
    """Random forest hyperparameters. Each split samples ``max_features`` features, by default the
    square root of the feature count. Each feature is discretized into at most ``max_bins`` bins.
    """

    n_estimators: int = 300
    max_depth: int = 4
    max_features: int | None = None
    min_samples_split: int = 10
    min_samples_leaf: int = 5
    class_weight: str | None = "balanced"
    seed: int = 0
    max_bins: int = DEFAULT_MAX_BINS


class _GiniImpurity(NamedTuple):
    """Gini split criterion over each node's counts of churned and retained customers."""

    settings: ForestSettings
    class_weights: np.ndarray

    def surplus(
        self, left: np.ndarray, right: np.ndarray, parent: np.ndarray
    ) -> np.ndarray:
        min_child_size = np.minimum(left[0] + left[1], right[0] + right[1])
        allowed = min_child_size >= max(1, self.settings.min_samples_leaf)
        allowed &= parent[0] + parent[1] >= self.settings.min_samples_split
        # The tolerance prevents floating-point error from counting as an impurity decrease.
        decrease = (
            self._mass(parent) * (1 - 1e-10) - self._mass(left) - self._mass(right)
        )
        return np.where(allowed, decrease, 0.0)

    def describe(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        churned, retained = sums * self.class_weights[:, None]
        weight = churned + retained
        probability = np.divide(
            retained, weight, out=np.full_like(weight, 0.5), where=weight > 0
        )
        return probability, weight, 2 * probability * (1 - probability)

    def larger_siblings(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of the node with more sampled rows in each adjacent sibling pair."""
        class_fractions = np.array([1 - nodes["node_value"], nodes["node_value"]])
        n_rows = nodes["node_weight"] * (
            class_fractions / self.class_weights[:, None]
        ).sum(axis=0)
        return np.arange(0, len(nodes), 2) + n_rows.reshape(-1, 2).argmax(axis=1)

    def _mass(self, sums: np.ndarray) -> np.ndarray:
        """Return the Gini impurity multiplied by the node weight."""
        churned = sums[0] * self.class_weights[0]
        retained = sums[1] * self.class_weights[1]
        return 2 * churned * retained / (churned + retained)


class _Frontier(NamedTuple):
    """A set of nodes awaiting a split, all from one forest and at the same depth.

    ``paths`` has one row per node: the sorted sides of the splits leading to it, then their cuts. A
    side is encoded as twice the feature index, plus 1 if the rows are above the cut. ``hands_down``
    enables histogram subtraction, in which case ``heirs`` holds each non-root node's larger sibling
    and ``inherited`` holds their serialized parent histograms.
    """

    folds: Folds
    criterion: _GiniImpurity
    nodes: np.ndarray
    paths: np.ndarray
    hands_down: bool = False
    heirs: np.ndarray = init_roots([])
    inherited: bytes = b""

    @classmethod
    def at_depth(
        cls, folds: Folds, criterion: _GiniImpurity, nodes: np.ndarray, depth: int
    ) -> Self:
        """Build the frontier of a forest's nodes that can be split in the next pass."""
        growable = depth < criterion.settings.max_depth
        level = nodes[(nodes["node_no"] >= 2**depth) & growable]
        path_numbers = level["node_no"][:, None] >> np.arange(depth)
        ancestors = nodes[
            _node_keys(nodes).searchsorted(
                _node_keys(level[:, None], path_numbers >> 1)
            )
        ]
        sides = 2 * ancestors["feature"] + path_numbers % 2
        cuts = ancestors["threshold"].astype(int)
        paths = np.hstack(
            np.divmod(np.sort(sides * MAX_BINS + cuts), MAX_BINS), dtype=np.int32
        )
        return cls(folds, criterion, level, paths)

    def deeper(self, nodes: np.ndarray, depth: int) -> Self:
        """Return this forest's next frontier, given all of its ``nodes``."""
        frontier = self.at_depth(self.folds, self.criterion, nodes, depth)
        return frontier.handing_down() if self.hands_down else frontier

    def part(self, positions: np.ndarray) -> Self:
        siblings = self.heirs[positions] if len(self.heirs) else self.heirs
        return self._replace(
            nodes=self.nodes[positions], paths=self.paths[positions], heirs=siblings
        )

    def handing_down(self) -> Self:
        """Enable histogram subtraction on a full level, counting only roots or smaller siblings."""
        if not self.paths.size:
            return self._replace(hands_down=True)
        larger = self.criterion.larger_siblings(self.nodes)
        return self.part(larger ^ 1)._replace(hands_down=True, heirs=self.nodes[larger])

    def inheriting(self, parent_histograms: _ParentHistograms) -> Self:
        return self._replace(
            inherited=b"".join(
                map(parent_histograms.get, _node_keys(self.heirs).tolist())
            )
        )

    def trees(self) -> np.ndarray:
        """Return the seeded hash of each node's tree."""
        return random_bits(self.criterion.settings.seed, self.nodes["tree_no"])

    def n_tried(self, n_features: int) -> int:
        return min(
            self.criterion.settings.max_features or math.isqrt(n_features), n_features
        )

    def tried(
        self, tree_numbers: np.ndarray, node_numbers: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Sample each node's candidate features deterministically, even before the node exists."""
        hash_keys = (
            self.criterion.settings.seed,
            tree_numbers[..., None],
            node_numbers[..., None],
        )
        sort_keys = random_bits(*hash_keys, np.arange(n_features))
        return sort_keys.argsort()[..., : self.n_tried(n_features)]

    def needed(self, nodes: np.ndarray, n_features: int) -> np.ndarray:
        """Return a (node, feature) mask of histograms needed to split or for later subtraction."""
        mask = np.zeros((len(nodes), n_features), dtype=bool)
        node_indices = np.arange(len(nodes))
        tree_numbers = nodes["tree_no"][:, None]
        node_numbers = nodes["node_no"][:, None]
        while (
            not mask.all() and node_numbers.min() < 2**self.criterion.settings.max_depth
        ):
            mask[
                node_indices[:, None, None],
                self.tried(tree_numbers, node_numbers, n_features),
            ] = True
            if not self.hands_down:
                break
            node_numbers = np.hstack([2 * node_numbers, 2 * node_numbers + 1])
        return mask

    def counted(self, n_features: int) -> np.ndarray:
        """Return a (node, feature) mask of histograms needed by a node or its larger sibling."""
        mask = self.needed(self.nodes, n_features)
        return mask | self.needed(self.heirs, n_features) if len(self.heirs) else mask


def fit(training: TrainingSet, settings: ForestSettings) -> Forest:
    """Fit a random forest on the full training set."""
    (nodes,) = fit_by_binning(training, [(training.folds, settings)], _fit_forests)
    return Forest(training.features, nodes)


def fit_grid(
    training: TrainingSet, grid: Sequence[ForestSettings], subsets: Sequence[Folds]
) -> list[GridFit]:
    """Fit every candidate in the grid on every subset of the folds.

    A forest with fewer or shallower trees is an exact truncation of a larger one with otherwise
    equal settings. Only the largest forest in each such group is trained; the rest derive from it.
    """
    groups: dict[ForestSettings, list[ForestSettings]] = {}
    for settings in dict.fromkeys(grid):
        validate_settings(settings)
        groups.setdefault(settings._replace(n_estimators=0, max_depth=0), []).append(
            settings
        )
    shapes = [
        [(candidate.n_estimators, candidate.max_depth) for candidate in group]
        for group in groups.values()
    ]
    largest = [
        base_settings._replace(n_estimators=max(sizes), max_depth=max(depths))
        for base_settings, (sizes, depths) in zip(
            groups, (zip(*group) for group in shapes)
        )
    ]

    forests = fit_by_binning(training, list(product(subsets, largest)), _fit_forests)
    prediction_order = [settings for group in groups.values() for settings in group]
    output_indices = [prediction_order.index(settings) for settings in grid]
    return [
        GridFit(partial(_predict_forests, subset_forests, shapes), output_indices)
        for subset_forests in batched(forests, len(largest))
    ]


def bootstrap_counts(row_hashes: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample."""
    return bootstrap.draw_bootstrap_weights(row_hashes, random_bits(seed, tree_no))


def _fit_forests(
    training: TrainingSet,
    binning: Binning,
    forests: Sequence[tuple[Folds, ForestSettings]],
) -> list[np.ndarray]:
    """Train several forests in shared passes over the data and return the nodes of each."""
    specs = [
        (
            folds,
            _GiniImpurity(
                settings, training.class_weights(folds, settings.class_weight)
            ),
        )
        for folds, settings in forests
    ]
    sizes = binning.sizes
    root_frontiers = [
        _Frontier.at_depth(*spec, init_roots(range(1, settings.n_estimators + 1)), 0)
        for spec, (_, settings) in zip(specs, forests)
    ]
    if training.size() >= _INHERITING_ROWS and _should_reuse_histograms(
        root_frontiers, sizes
    ):
        root_frontiers = [frontier.handing_down() for frontier in root_frontiers]

    n_leaves = sum(
        settings.n_estimators * 2**settings.max_depth for _, settings in forests
    )
    n_jobs = math.ceil(n_leaves / _NODES_PER_JOB)
    bin_inputs = partial(to_bins, binning.cuts)
    with CachedBlocks(training, n_jobs, bin_inputs, _BLOCK_SCALE) as blocks:
        forest_nodes = _grow_level_wise(blocks, sizes, root_frontiers)
    return [binning.with_thresholds(nodes) for nodes in forest_nodes]


def _should_reuse_histograms(
    root_frontiers: Sequence[_Frontier], sizes: np.ndarray
) -> bool:
    """Check that histogram subtraction would count few extra features and fit the size limit."""
    min_feature_fraction = min(
        frontier.n_tried(len(sizes)) for frontier in root_frontiers
    ) / len(sizes)
    n_bytes = sum(
        _estimate_parent_histogram_bytes(frontier, sizes) for frontier in root_frontiers
    )
    return (
        min_feature_fraction >= _HISTOGRAM_REUSE_FRACTION
        and n_bytes <= _INHERITED_BYTES
    )


def _estimate_parent_histogram_bytes(roots: _Frontier, sizes: np.ndarray) -> float:
    """Estimate the peak size of one level's parent histograms, assuming fully grown trees."""
    skip_prob = 1 - roots.n_tried(len(sizes)) / len(sizes)
    depth = roots.criterion.settings.max_depth
    level_factors = (
        2 ** (level - 1) * (1 - skip_prob ** (2 ** (depth - level) - 1))
        for level in range(1, depth)
    )
    return len(roots.nodes) * max(level_factors, default=0) * int(sizes.sum()) * 8


def _grow_level_wise(
    blocks: CachedBlocks, sizes: np.ndarray, frontiers: Sequence[_Frontier]
) -> list[np.ndarray]:
    """Grow each frontier's roots into trees, one level per pass over the data."""
    count_fn = partial(_compute_block_histograms, sizes)
    split_fn = partial(_split_frontiers, sizes)
    forest_nodes, parent_histograms, depth = (
        [frontier.nodes for frontier in frontiers],
        [{} for _ in frontiers],
        0,
    )
    while any(len(frontier.nodes) for frontier in frontiers):
        jobs = {
            job: [
                frontier.inheriting(histograms)
                for frontier, histograms in zip(job_frontiers, parent_histograms)
            ]
            for job, job_frontiers in _partition_by_path(
                frontiers, blocks.lanes
            ).items()
        }
        changes, parent_histograms = [[] for _ in frontiers], [{} for _ in frontiers]
        max_cells = max(
            sum(_count_cells(frontier, sizes) for frontier in job_frontiers)
            for job_frontiers in jobs.values()
        )
        for job_results in blocks.reduce(
            jobs, count_fn, split_fn, max_cells * 4
        ).values():
            for forest_idx, (nodes, new_histograms) in enumerate(job_results):
                changes[forest_idx].append(nodes)
                parent_histograms[forest_idx] |= new_histograms
        forest_nodes, depth = list(map(_upsert_nodes, forest_nodes, changes)), depth + 1
        frontiers = [
            frontier.deeper(nodes, depth)
            for frontier, nodes in zip(frontiers, forest_nodes)
        ]
    return forest_nodes


def _partition_by_path(
    frontiers: Sequence[_Frontier], parallelism: int
) -> dict[int, list[_Frontier]]:
    """Partition a level into jobs, co-locating nodes that cover mostly the same rows.

    Thousands of trees split on the same few features first and differ mainly in their thresholds.
    """
    tree_hashes = np.concatenate([frontier.trees() for frontier in frontiers])
    order = np.lexsort(
        [tree_hashes, *np.vstack([frontier.paths for frontier in frontiers]).T[::-1]]
    )
    spans = list(
        pairwise(np.cumsum([0, *(len(frontier.nodes) for frontier in frontiers)]))
    )
    n_jobs = min(
        len(order), parallelism * math.ceil(len(order) / (parallelism * _NODES_PER_JOB))
    )
    return {
        job: [
            frontier.part(indices[(start <= indices) & (indices < end)] - start)
            for frontier, (start, end) in zip(frontiers, spans)
        ]
        for job, indices in enumerate(np.array_split(order, n_jobs))
    }


def _node_keys(nodes: np.ndarray, node_numbers: np.ndarray | None = None) -> np.ndarray:
    """Build (tree, node) sort keys for the nodes, or for other ``node_numbers`` in their trees."""
    tree_prefixes = nodes["tree_no"].astype(np.int64) << 32
    return tree_prefixes + (nodes["node_no"] if node_numbers is None else node_numbers)


def _upsert_nodes(nodes: np.ndarray, changes: Sequence[np.ndarray]) -> np.ndarray:
    """Return the forest's nodes with ``changes`` upserted by node key."""
    combined = np.concatenate([*changes, nodes], dtype=nodes.dtype)
    return combined[np.unique(_node_keys(combined), return_index=True)[1]]


def _count_cells(frontier: _Frontier, sizes: np.ndarray) -> int:
    return 2 * int(frontier.counted(len(sizes)).sum(axis=0) @ sizes)


def _valid_cell_mask(sizes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return a (histogram, class, bin) mask of the cells within each feature's bin count."""
    return (np.arange(sizes.max()) < sizes[:, None, None]).repeat(2, axis=1)[features]


def _compute_block_histograms(
    sizes: np.ndarray | int, block: Block, groves: Sequence[_Frontier]
) -> np.ndarray:
    """Compute a block's bootstrap counts for the cells selected by :func:`_valid_cell_mask`.

    ``sizes`` is the number of bins per feature. Forests that use overlapping folds or different
    ``max_features`` often make the same splits, and counting by fold lets them share those nodes'
    histograms. A tree's nodes that differ only in their cuts are sorted together to share its
    bootstrap draws, next to the nodes of trees with similar cuts.
    """
    n_features = len(block.inputs)
    n_bins = int(np.max(sizes))
    histograms = bootstrap.Histograms(block, n_bins)
    sides, cuts = np.hsplit(np.vstack([frontier.paths for frontier in groves]), 2)
    tree_hashes = np.concatenate([frontier.trees() for frontier in groves]).view(
        np.int64
    )
    first_indices, group_ids = _unique_rows(sides, tree_hashes)
    unique_indices, node_indices = _unique_rows(
        sides, cuts[first_indices][group_ids], tree_hashes, cuts
    )
    sides, cuts, tree_hashes = (
        sides[unique_indices],
        cuts[unique_indices],
        tree_hashes[unique_indices].view(np.uint64),
    )

    masks = [frontier.counted(n_features) for frontier in groves]
    request_nodes, features = np.vstack(masks).nonzero()
    unique_requests, inverse = np.unique(
        node_indices[request_nodes] * n_features + features, return_inverse=True
    )
    node_indices, features = np.divmod(unique_requests, n_features)

    fold_counts = np.empty(
        (len(unique_requests), len(histograms.folds), 2, n_bins), dtype=np.int32
    )
    boundaries = np.flatnonzero((sides[1:] != sides[:-1]).any(axis=1)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(unique_indices)]):
        group_sides = [divmod(side, 2) for side in sides[start].tolist()]
        nodes = bootstrap.NodeGroup(
            group_sides, cuts[start:end], tree_hashes[start:end]
        )
        selection = slice(*node_indices.searchsorted([start, end]))
        fold_counts[selection] = histograms.count(
            nodes, node_indices[selection] - start, features[selection]
        )

    counts = np.zeros((len(inverse), 2, n_bins), dtype=np.int32)
    ends = np.cumsum([mask.sum() for mask in masks])
    for frontier, selection, sums in zip(
        groves, np.split(inverse, ends), np.split(counts, ends)
    ):
        for fold_idx, fold in enumerate(histograms.folds):
            if fold in frontier.folds:
                sums += fold_counts[selection, fold_idx]
    return counts[
        _valid_cell_mask(np.broadcast_to(sizes, n_features), features[inverse])
    ]


def _unique_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, in sorted order, and the inverse indices."""
    return np.unique(
        np.column_stack(columns), axis=0, return_index=True, return_inverse=True
    )[1:]


def _split_frontiers(
    sizes: np.ndarray, groves: Sequence[_Frontier], sums: np.ndarray
) -> list[tuple[np.ndarray, _ParentHistograms]]:
    """Split each frontier, returning its updated and new nodes and the parent histograms."""
    ends = np.cumsum([_count_cells(frontier, sizes) for frontier in groves])
    return [
        _split_frontier(sizes, frontier, frontier_sums)
        for frontier, frontier_sums in zip(groves, np.split(sums, ends))
    ]


def _split_frontier(
    sizes: np.ndarray, frontier: _Frontier, sums: np.ndarray
) -> tuple[np.ndarray, _ParentHistograms]:
    nodes = frontier.nodes
    available_mask = frontier.counted(len(sizes))
    if len(frontier.heirs):
        needed_mask = frontier.needed(frontier.heirs, len(sizes))
        sibling_sums = np.frombuffer(frontier.inherited, np.int32) - _select_sums(
            sizes, sums, available_mask, needed_mask
        )
        nodes = np.concatenate([nodes, frontier.heirs])
        available_mask = np.vstack([available_mask, needed_mask])
        sums = np.concatenate([sums, sibling_sums])

    candidate_features = frontier.tried(nodes["tree_no"], nodes["node_no"], len(sizes))
    histograms = _unpack_histograms(sizes, sums, available_mask, candidate_features)
    updated_nodes = grow_level(
        nodes, np.arange(len(nodes)), candidate_features, histograms, frontier.criterion
    )
    if not frontier.hands_down:
        return updated_nodes, {}

    is_child = updated_nodes["node_no"] > nodes["node_no"].max(initial=0)
    larger_children = updated_nodes[is_child][
        frontier.criterion.larger_siblings(updated_nodes[is_child])
    ]
    parents = _node_keys(nodes).argsort()[updated_nodes["feature"][~is_child] != LEAF]
    needed_mask = np.zeros_like(available_mask)
    needed_mask[parents] = frontier.needed(larger_children, len(sizes))
    parent_sums = _select_sums(sizes, sums, available_mask, needed_mask).astype(
        np.int32
    )
    sums_by_node = np.split(parent_sums, np.cumsum(2 * needed_mask @ sizes))
    return updated_nodes, dict(
        zip(
            _node_keys(larger_children).tolist(),
            (sums_by_node[idx].tobytes() for idx in parents),
        )
    )


def _select_sums(
    sizes: np.ndarray,
    sums: np.ndarray,
    available_mask: np.ndarray,
    selected_mask: np.ndarray,
) -> np.ndarray:
    """Filter the sums of the available (node, feature) pairs down to the selected pairs."""
    return sums[
        selected_mask[available_mask].repeat(2 * sizes[available_mask.nonzero()[1]])
    ]


def _unpack_histograms(
    sizes: np.ndarray,
    sums: np.ndarray,
    available_mask: np.ndarray,
    candidate_features: np.ndarray,
) -> np.ndarray:
    """Unpack the sums by node, candidate feature, class and bin. Candidate order breaks ties."""
    node_indices = np.arange(len(candidate_features))[:, None]
    selected_mask = np.zeros_like(available_mask)
    selected_mask[node_indices, candidate_features] = True
    valid_cells = _valid_cell_mask(sizes, np.sort(candidate_features))
    counts = np.zeros(valid_cells.shape, dtype=sums.dtype)
    counts[valid_cells] = _select_sums(sizes, sums, available_mask, selected_mask)
    return counts[node_indices, candidate_features.argsort().argsort()]


def _predict_forests(
    forests: Sequence[np.ndarray],
    shapes: Sequence[Sequence[tuple[int, int]]],
    inputs: np.ndarray,
) -> np.ndarray:
    return np.vstack(
        [_predict_subforests(*group, inputs) for group in zip(forests, shapes)]
    )


def _predict_subforests(
    nodes: np.ndarray, shapes: Sequence[tuple[int, int]], inputs: np.ndarray
) -> np.ndarray:
    """Score the inputs with the forest truncated to each (tree count, depth) in ``shapes``."""
    values = {
        depth: _values_at_depth(nodes, depth)
        for depth in {depth for _, depth in shapes}
    }
    totals = {depth: np.zeros(inputs.shape[1]) for depth in values}
    scores = {}
    for n_trees, (node_indices, leaf_assignments) in enumerate(
        iter_leaf_assignments(nodes, inputs), start=1
    ):
        positions = leaf_assignments.astype(np.intp)
        for depth, total in totals.items():
            total += take_unchecked(values[depth][node_indices], positions)
            if (n_trees, depth) in shapes:
                scores[n_trees, depth] = total / n_trees
    return np.array([scores[shape] for shape in shapes])


def _values_at_depth(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Return each node's value, using the ancestor at ``depth`` for any deeper node."""
    excess_depth = np.maximum(np.log2(nodes["node_no"]).astype(int) - depth, 0)
    ancestors = _node_keys(nodes).searchsorted(
        _node_keys(nodes, nodes["node_no"] >> excess_depth)
    )
    return nodes["node_value"][ancestors]
