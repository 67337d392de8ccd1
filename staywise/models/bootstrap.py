"""Per-block histograms of bootstrap sample weights for many trees, by fold, class and bin."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from staywise.functions.arrays import take_unchecked
from staywise.models.blocks import Block
from staywise.models.growing import FeatureBundle, bundle_features, row_draws

# Inverse CDF of Poisson(1): maps a row's uniform 16-bit draw to its bootstrap weight.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Sized so that the summed weights of a run fit in a uint8, and those of a chunk in a uint16.
_RUN_ROWS = (2**8 - 1) // int(_POISSON_TABLE.max())
_CHUNK_ROWS = 2**8 * _RUN_ROWS

# Maximum number of nodes per batch, and number of random draws generated at a time.
_NODES_PER_BATCH = 32
_DRAWS = 32_768

# Low-cardinality features are bundled into one histogram of at most this many bin combinations.
_CELLS = 64

# Minimum histograms per feature and rows per fold for sorting the rows by bin to be worthwhile.
_SHARED_HISTOGRAMS = 4
_SHARED_ROWS = 500


def draw_bootstrap_weights(
    row_hashes: np.ndarray, tree_hashes: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample."""
    return _POISSON_TABLE.take(row_draws(row_hashes, tree_hashes), out=out, mode="wrap")


class _NodeBatch(NamedTuple):
    """A batch of nodes, with their distinct ``trees`` and per-node split conditions (``tests``).

    ``reach`` holds batch-level filters. Rows that fail one belong to none of the nodes, so no
    weights are drawn for them.
    """

    trees: np.ndarray
    tree_at: np.ndarray
    tests: list[tuple[int, int, np.ndarray]]
    reach: list[tuple[int, int, int]]

    def drawn(
        self, row_hashes: np.ndarray, bins: Mapping[int, np.ndarray], rows: slice
    ) -> np.ndarray:
        """Return weights by row and node, packed eight nodes per uint64, plus a final zero row."""
        row_hashes = row_hashes[rows]
        split_bins = [bins[feature][rows] for feature, _, _ in self.tests]
        if not self.reach:
            return self._of_all(row_hashes, split_bins)
        masks = (
            _passes_split(bins[feature][rows], *condition)
            for feature, *condition in self.reach
        )
        (selected,) = reduce(np.logical_and, masks).nonzero()
        positions = np.full(len(row_hashes) + 1, len(selected))
        positions[selected] = np.arange(len(selected))
        weights = self._of_all(
            take_unchecked(row_hashes, selected),
            [take_unchecked(column, selected) for column in split_bins],
        )
        return take_unchecked(weights, positions)

    def _of_all(
        self, row_hashes: np.ndarray, split_bins: Sequence[np.ndarray]
    ) -> np.ndarray:
        node_weights = np.empty((len(self.trees), len(row_hashes)), dtype=np.uint8)
        step = max(1, _DRAWS // max(1, len(row_hashes)))
        for start in range(0, len(self.trees), step):
            draw_bootstrap_weights(
                row_hashes,
                self.trees[start : start + step, None],
                node_weights[start : start + step],
            )
        if len(self.trees) < len(self.tree_at):
            node_weights = take_unchecked(node_weights, self.tree_at)
        for column, (_, above, cuts) in zip(split_bins, self.tests):
            node_weights *= _passes_split(column, above, cuts).view(np.uint8)
        width = max(8, 2 ** (len(node_weights) - 1).bit_length())
        weights = np.zeros((len(row_hashes) + 1, width), dtype=np.uint8)
        weights[:-1, : len(node_weights)] = node_weights.T
        return weights.view(np.uint64)


class NodeGroup(NamedTuple):
    """Nodes whose paths share the same ``sides``: (feature, whether rows are above the cut) pairs.

    Each node has its own row in ``cuts`` and its tree's hash in ``trees``.
    """

    sides: list[tuple[int, int]]
    cuts: np.ndarray
    trees: np.ndarray

    def loosest(self) -> list[tuple[int, int, int]]:
        """Return each side with its least restrictive cut, which keeps the rows of every node."""
        return [
            (feature, above, min(cuts) if above else max(cuts))
            for (feature, above), cuts in zip(self.sides, self.cuts.T.tolist())
        ]

    def batches(self) -> Iterator[_NodeBatch]:
        """Yield the nodes in batches, preserving their order."""
        group_filters = self.loosest()
        for start in range(0, len(self.trees), _NODES_PER_BATCH):
            batch = slice(start, start + _NODES_PER_BATCH)
            batch_filters = NodeGroup(
                self.sides, self.cuts[batch], self.trees[batch]
            ).loosest()
            node_conditions = [
                (feature, above, cuts[:, None].astype(np.uint8))
                for (feature, above, cut), cuts in zip(
                    batch_filters, self.cuts[batch].T
                )
                if (cuts != cut).any()
            ]
            tree_hashes, tree_indices = np.unique(
                self.trees[batch], return_inverse=True
            )
            if len(tree_hashes) == len(tree_indices):
                tree_hashes, tree_indices = self.trees[batch], np.arange(
                    len(tree_hashes)
                )
            yield _NodeBatch(
                tree_hashes,
                tree_indices,
                node_conditions,
                [
                    condition
                    for condition in batch_filters
                    if condition not in group_filters
                ],
            )


class Histograms:
    """Builds histograms of a block's rows, indexed by position in ``folds``, class and bin."""

    def __init__(self, block: Block, n_bins: int):
        self.folds = range(int(block.fold[0]), int(block.fold[-1]) + 1)
        self._block, self._n_bins = block, n_bins
        groups = (block.fold - block.fold[0]) * 2 + block.label
        self._bounds = groups.searchsorted(
            np.arange(2 * len(self.folds) + 1, dtype=groups.dtype)
        )
        self._tests = []
        self._passing = [np.arange(len(groups))]

    def count(
        self, nodes: NodeGroup, node_indices: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Compute one histogram for each (node index, feature) pair."""
        rows = self._rows_on(nodes.loosest())
        used_features = {*features.tolist(), *(feature for feature, _ in nodes.sides)}
        bins = {
            feature: take_unchecked(self._block.inputs[feature], rows)
            for feature in used_features
        }
        use_batches = len(features) >= _SHARED_HISTOGRAMS * len(used_features)
        use_batches &= len(rows) >= _SHARED_ROWS * len(self.folds)
        count_fn = self._together if use_batches else self._node_by_node
        row_hashes = take_unchecked(self._block.token, rows)
        bounds = rows.searchsorted(self._bounds)
        counts = count_fn(row_hashes, bins, bounds, nodes, node_indices, features)
        return counts.reshape(len(features), len(self.folds), 2, self._n_bins)

    def _rows_on(self, conditions: list[tuple[int, int, int]]) -> np.ndarray:
        """Return the rows matching all conditions, reusing any prefix cached by the last call."""
        while self._tests != conditions[: len(self._tests)]:
            del self._tests[-1], self._passing[-1]
        for feature, above, cut in conditions[len(self._tests) :]:
            rows = self._passing[-1]
            (selected,) = _passes_split(
                take_unchecked(self._block.inputs[feature], rows), above, cut
            ).nonzero()
            self._tests.append((feature, above, cut))
            self._passing.append(take_unchecked(rows, selected))
        return self._passing[-1]

    def _node_by_node(
        self,
        row_hashes: np.ndarray,
        bins: Mapping[int, np.ndarray],
        bounds: np.ndarray,
        nodes: NodeGroup,
        node_indices: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        n_cells = 2 * len(self.folds) * self._n_bins
        counts = []
        group_offsets = np.arange(
            0, n_cells, self._n_bins, dtype=np.min_scalar_type(n_cells)
        )
        row_offsets = group_offsets.repeat(np.diff(bounds))
        cells = {feature: row_offsets + column for feature, column in bins.items()}
        for node_idx, requests in groupby(
            zip(node_indices.tolist(), features.tolist()), itemgetter(0)
        ):
            bootstrap_weights = draw_bootstrap_weights(
                row_hashes, nodes.trees[node_idx]
            )
            in_node = bootstrap_weights > 0
            for (feature, above, group_cut), cut in zip(
                self._tests, nodes.cuts[node_idx].tolist()
            ):
                if cut != group_cut:
                    in_node &= _passes_split(bins[feature], above, cut)
            (rows,) = in_node.nonzero()
            weights = take_unchecked(bootstrap_weights, rows).astype(float)
            counts += [
                np.bincount(take_unchecked(cells[feature_idx], rows), weights, n_cells)
                for _, feature_idx in requests
            ]
        return np.array(counts, dtype=np.int32)

    def _together(
        self,
        row_hashes: np.ndarray,
        bins: Mapping[int, np.ndarray],
        bounds: np.ndarray,
        nodes: NodeGroup,
        node_indices: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        feature_masks = {
            feature: features == feature for feature in np.unique(features).tolist()
        }
        bundles = bundle_features(
            {feature: int(bins[feature].max()) + 1 for feature in feature_masks}, _CELLS
        )
        joint_bins = [
            (_combine_bins(bins, bundle), math.prod(bundle.values()))
            for bundle in bundles
        ]
        sizes = [size for _, size in joint_bins]
        batches = list(nodes.batches())
        cells = np.zeros(
            (2 * len(self.folds), sum(sizes), len(nodes.trees)), dtype=np.int32
        )
        for sums, (start, end) in zip(cells, pairwise(bounds.tolist())):
            chunk_bounds = np.linspace(
                start, end, math.ceil((end - start) / _CHUNK_ROWS) + 1, dtype=int
            )
            for chunk in map(slice, chunk_bounds, chunk_bounds[1:]):
                runs = [_runs(values[chunk], size) for values, size in joint_bins]
                _accumulate_chunk(
                    sums,
                    runs,
                    (batch.drawn(row_hashes, bins, chunk) for batch in batches),
                )

        counts = np.zeros((len(node_indices), len(cells), self._n_bins), dtype=np.int32)
        for bundle, table in zip(bundles, np.split(cells, np.cumsum(sizes), axis=1)):
            for feature, size in bundle.items():
                table = table.reshape(len(cells), size, -1, len(nodes.trees))
                mask = feature_masks[feature]
                counts[mask, :, :size] = np.einsum("gbcn->ngb", table)[
                    node_indices[mask]
                ]
                table = np.einsum("gbcn->gcn", table)
        return counts


def _passes_split(bins: np.ndarray, above: int, cut: int | np.ndarray) -> np.ndarray:
    return bins > cut if above else bins <= cut


def _combine_bins(bins: Mapping[int, np.ndarray], bundle: FeatureBundle) -> np.ndarray:
    """Encode each row's bins for the bundled features as a single joint bin index."""
    first, *others = bundle
    cells = bins[first]
    for feature in others:
        cells = cells * bundle[feature] + bins[feature]
    return cells


def _accumulate_chunk(
    sums: np.ndarray,
    bundle_runs: Sequence[tuple[np.ndarray, np.ndarray]],
    batches: Iterator[np.ndarray],
) -> None:
    """Add a chunk's weights to ``sums`` by cell and node, given each bundle's :func:`_runs`.

    A row's weights for a batch of nodes are contiguous bytes, so one vectorized addition updates
    every node. Counts are added eight bytes at a time; none can overflow into its neighbor.
    """
    runs, run_counts = zip(*bundle_runs)
    run_counts = np.concatenate(run_counts)
    (nonempty_cells,) = run_counts.nonzero()
    starts = (run_counts.cumsum() - run_counts)[nonempty_cells]
    cell_sums = []
    for weights in batches:
        run_sums = [
            np.add.reduce(weights.take(row_indices, axis=0, mode="clip"))
            for row_indices in runs
        ]
        packed = (
            np.concatenate(run_sums).view(np.uint8).astype(np.uint16).view(np.uint64)
        )
        cell_sums.append(np.add.reduceat(packed, starts))
    sums[nonempty_cells] += np.hstack(cell_sums).view(np.uint16)[:, : sums.shape[1]]


def _runs(bins: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices grouped by bin into runs, one per column, and the run count of each bin.

    Each bin's last run is padded with indices past the last row.
    """
    sizes = np.bincount(bins, minlength=n_bins)
    padding = -sizes % _RUN_ROWS
    padded = np.concatenate([bins, np.arange(n_bins, dtype=bins.dtype).repeat(padding)])
    runs = padded.argsort(kind="stable").reshape(-1, _RUN_ROWS)
    return np.ascontiguousarray(runs.T), (sizes + padding) // _RUN_ROWS
