"""Best-fit decreasing bin packing, and a lower bound for measuring its optimality gap."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_DUAL_FEASIBLE_PARAMS = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin, placing items longest first into the fullest bin that fits."""
    bin_ids = np.zeros(len(lengths), dtype=np.int64)
    n_bins = 0
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            residual = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        bin_ids[item_idx] = bin_id
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins (Fekete and Schepers, Math. Programming 2001).

    A dual-feasible function rescales items so that any set that fits in a bin still fits. The total
    rescaled size is therefore a bound. This returns the best over two families and their compositions:

    - For a threshold e, items smaller than e count as 0 and those leaving less than e count as a full bin.
    - For an integer k, sizes are rounded down to multiples of 1 / (k + 1), each of which counts as 1 / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    size_mappings = [sizes]
    for k in _DUAL_FEASIBLE_PARAMS:
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        size_mappings.append(np.where(remainder == 0, sizes * k, quotient * capacity))

    thresholds = np.arange(capacity // 2 + 1)
    n_large = len(lengths) - counts.cumsum()[capacity - thresholds]
    best_bound = 0
    for mapped_sizes in size_mappings:
        prefix_sums = np.append(0, np.cumsum(counts * mapped_sizes))
        medium_total = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound, np.max(n_large - (-medium_total // mapped_sizes[capacity]))
        )
    return int(best_bound)
