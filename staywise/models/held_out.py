"""Exact validation metrics for every grid search candidate on its held-out folds.

Rows are scored within their partitions. Each task emits one sorted array per fold, candidate and
score range, so the shuffle moves a few large rows instead of one per customer and candidate.
Statistics are then computed independently for each range and summed per fold.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.columns import FOLD_COL, LABEL_COL
from staywise.functions.arrays import structs_to_matrix, to_double_struct
from staywise.models.training import ROW_HASH, GridFit, TrainingSet

# These bound task memory: a task processes one range or block at a time, but holds many copies.
SCORES_PER_RANGE = 200_000
SCORES_PER_BLOCK = 4_000_000
ROWS_PER_BLOCK = 20_000

_MAX_RANGES = 4_096
_SAMPLES_PER_RANGE = 20
_MIN_PROBABILITY = 1e-15
_ROUNDED_AUC_SCORING = "rounded_roc_auc"

# "Stayed" is the positive class, predicted when the score exceeds 0.5. For AUC, each
# positive-negative pair adds 2 to `points` if the positive scores higher and 1 if they tie.
_AUC_SQL = "try_divide(points, 2 * n_stayed * n_left)"
_RECALL_SQL = "try_divide(hits, n_stayed)"
_SCORING_SQL = {
    "roc_auc": _AUC_SQL,
    "average_precision": "try_divide(precisions, n_stayed)",
    _ROUNDED_AUC_SCORING: _AUC_SQL,
    "accuracy": "(hits + n_left - false_alarms) / (n_stayed + n_left)",
    "balanced_accuracy": f"({_RECALL_SQL} + 1 - try_divide(false_alarms, n_left)) / 2",
    "precision": "hits / greatest(hits + false_alarms, 1)",
    "recall": _RECALL_SQL,
    "f1": "try_divide(2 * hits, hits + false_alarms + n_stayed)",
    "neg_log_loss": "log_likelihood / (n_stayed + n_left)",
}

# Metrics a search can maximise. The first two need only a ranking; the rest need probabilities.
SCORINGS = tuple(_SCORING_SQL)
RANK_SCORINGS = SCORINGS[:2]

_CANDIDATE_KEYS = [FOLD_COL, "output"]
_RANGE_KEYS = [*_CANDIDATE_KEYS, "range"]
_STAT_COLUMNS = (
    "n_left",
    "n_stayed",
    "points",
    "precisions",
    "hits",
    "false_alarms",
    "log_likelihood",
)
_RANGE_KEYS_SCHEMA = ", ".join(f"{name} long" for name in _RANGE_KEYS)
_TIES_DTYPE = np.dtype([("score", "<f8"), ("n_left", "<u4"), ("n_stayed", "<u4")])

Batches = Iterator[pa.RecordBatch]


def compute_held_out_scores(
    held_out: TrainingSet, fits: Sequence[GridFit], scorings: Sequence[str]
) -> dict[str, list[list[float | None]]]:
    """Evaluate each ``fits[fold]`` on that fold's rows, indexed by metric, candidate and fold."""
    scores = {}
    for digits in {4 if name == _ROUNDED_AUC_SCORING else None for name in scorings}:
        metric_names = [
            name for name in scorings if (name == _ROUNDED_AUC_SCORING) == bool(digits)
        ]
        fold_stats_df = _compute_fold_stats(held_out, fits, digits)
        rows = fold_stats_df.selectExpr(
            *_CANDIDATE_KEYS, *(_SCORING_SQL[name] for name in metric_names)
        ).collect()
        for col_idx, name in enumerate(metric_names, start=len(_CANDIDATE_KEYS)):
            score_by_key = {row[:2]: row[col_idx] for row in rows}
            by_fold = [
                [score_by_key.get((fold, output)) for output in fit.outputs]
                for fold, fit in enumerate(fits)
            ]
            scores[name] = [list(fold_scores) for fold_scores in zip(*by_fold)]
    return scores


def _compute_fold_stats(
    held_out: TrainingSet, fits: Sequence[GridFit], digits: int | None
) -> DataFrame:
    """Aggregate the statistics that the metrics need, per fold and model output."""
    rows = held_out.rows.select(
        FOLD_COL, LABEL_COL, to_double_struct(held_out.features).alias("x"), ROW_HASH
    )
    n_ranges = min(
        math.ceil(held_out.size() / len(fits) / SCORES_PER_RANGE), _MAX_RANGES
    )
    edges = _sample_range_bounds(rows, held_out.size(), fits, n_ranges)
    if held_out.is_small:
        # Repartition by fold so small inputs still use the cores and give each model full batches.
        partitions_per_fold = max(1, held_out.cores // len(fits))
        partition_id = F.expr(
            f"int({FOLD_COL} * {partitions_per_fold} + pmod({ROW_HASH}, {partitions_per_fold}))"
        )
        rows = rows.repartitionById(len(fits) * partitions_per_fold, partition_id)
    rows = rows.sortWithinPartitions(FOLD_COL)

    build_runs = partial(_build_sorted_runs, fits, edges, digits, SCORES_PER_BLOCK)
    runs = rows.mapInArrow(
        build_runs,
        f"{_RANGE_KEYS_SCHEMA}, n_left_above long, n_stayed_above long, ties binary",
    )
    stats_schema = ", ".join(f"{name} double" for name in _STAT_COLUMNS)
    range_stats_df = runs.groupBy(_RANGE_KEYS).applyInArrow(
        _measure_range, f"{_RANGE_KEYS_SCHEMA}, {stats_schema}"
    )
    return range_stats_df.groupBy(_CANDIDATE_KEYS).agg(
        *(F.sum(name).alias(name) for name in _STAT_COLUMNS)
    )


def _sample_range_bounds(
    rows: DataFrame, n_rows: int, fits: Sequence[GridFit], n_ranges: int
) -> dict[tuple[int, int], np.ndarray]:
    """Estimate score range boundaries per fold and output from a sample of bounded size.

    The boundaries affect only load balancing, not the resulting metrics.
    """
    if n_ranges <= 1:
        return {}
    sample_df = rows.sample(
        min(1.0, _SAMPLES_PER_RANGE * (n_ranges + 50) / n_rows), seed=0
    )
    inputs = structs_to_matrix(sample_df.select("x").toArrow()["x"].combine_chunks())
    return {
        (fold, output): np.quantile(scores, np.arange(1, n_ranges) / n_ranges)
        for fold, fit in enumerate(fits)
        for output, scores in enumerate(fit.predict(inputs))
    }


def _build_sorted_runs(
    fits: Sequence[GridFit],
    edges: dict,
    digits: int | None,
    block_scores: int,
    batches: Batches,
) -> Batches:
    """Score each block and yield one sorted run per model output and score range.

    A run holds the class counts for each distinct score in the range, along with the class counts
    of the block's rows that score above the range.
    """
    column_names = [*_RANGE_KEYS, "n_left_above", "n_stayed_above", "ties"]
    size = min(block_scores // len(fits[0].outputs), ROWS_PER_BLOCK)
    for fold, block in _iter_fold_blocks(batches, size):
        labels = block[LABEL_COL].to_numpy()
        for output, scores in enumerate(
            fits[fold].predict(structs_to_matrix(block["x"]))
        ):
            score_counts = _count_ties(
                scores.round(digits) if digits else scores, 1 - labels, labels
            )
            ties = np.rec.fromarrays(score_counts, dtype=_TIES_DTYPE).view(np.ndarray)
            split_indices = ties["score"].searchsorted(edges.get((fold, output), []))
            neg_above, pos_above = (
                np.append(counts[::-1].cumsum()[::-1], 0) for counts in score_counts[1:]
            )
            runs = [
                (
                    fold,
                    output,
                    range_idx,
                    int(neg_above[end]),
                    int(pos_above[end]),
                    ties[start:end].tobytes(),
                )
                for range_idx, (start, end) in enumerate(
                    pairwise([0, *split_indices.tolist(), len(ties)])
                )
            ]
            yield pa.record_batch(list(zip(*runs)), column_names)


def _iter_fold_blocks(
    batches: Batches, size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Regroup batches sorted by fold into single-fold blocks.

    A block is flushed when the fold changes or once it has at least ``size`` rows.
    """
    current_fold, buffer = None, []
    for batch in batches:
        folds = batch[FOLD_COL].to_numpy()
        for fold in np.unique(folds).tolist():
            if buffer and (fold != current_fold or sum(map(len, buffer)) >= size):
                yield current_fold, pa.concat_batches(buffer)
                buffer = []
            current_fold = fold
            buffer.append(batch.filter(folds == fold))
    if buffer:
        yield current_fold, pa.concat_batches(buffer)


def _count_ties(scores: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct scores in ascending order, and each count array summed by score."""
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    return [distinct_scores, *(np.bincount(inverse, weights) for weights in counts)]


def _measure_range(runs: pa.Table) -> pa.Table:
    ties = np.frombuffer(b"".join(runs["ties"].to_pylist()), _TIES_DTYPE)
    scores, negatives, positives = np.flip(
        _count_ties(*(ties[name] for name in _TIES_DTYPE.names)), axis=1
    )
    cum_positives = runs["n_stayed_above"].to_numpy().sum() + positives.cumsum()
    cum_negatives = runs["n_left_above"].to_numpy().sum() + negatives.cumsum()
    log_prob_pos, log_prob_neg = np.log(
        np.maximum([scores, 1 - scores], _MIN_PROBABILITY)
    )
    stats = (
        negatives.sum(),
        positives.sum(),
        negatives @ (2 * cum_positives - positives),
        positives @ (cum_positives / (cum_positives + cum_negatives)),
        positives @ (scores > 0.5),
        negatives @ (scores > 0.5),
        positives @ log_prob_pos + negatives @ log_prob_neg,
    )
    keys = {name: runs[name][:1] for name in _RANGE_KEYS}
    return pa.table(keys | {name: [value] for name, value in zip(_STAT_COLUMNS, stats)})
