"""Aggregations over the training rows, computed for many model fits in a single scan.

Each training iteration needs sums over the rows: gradients for a regression, histograms for a tree
level. A hyperparameter search runs hundreds of fits, which would take tens of thousands of scans if
run sequentially. Instead, the rows are packed once into cached NumPy blocks, and each scan computes
the aggregates for all fits together.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import batched
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from staywise.columns import FOLD_COL, LABEL_COL
from staywise.functions.arrays import structs_to_matrix, to_double_struct
from staywise.models.training import ROW_HASH, Folds, TrainingSet

BLOCK_ROWS = 100_000
BLOCK_BYTES = 4_000_000
SHARD_ROWS = 2_000_000

# Limits on partial sums: memory per task, fan-in per merge group, size per Arrow batch, and the
# size up to which collecting them to the driver is cheaper than another shuffle.
TASK_BYTES = 128 * 2**20
FAN_IN = 32
BATCH_BYTES = 4 * 2**20
FETCH_BYTES = 8 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Each row holds either a block or a chunk of the preceding block's memo.
_BLOCKS_SCHEMA = StructType().add("slot", LongType()).add("block", BinaryType())
_SUMS_SCHEMA = (
    StructType()
    .add("job", LongType())
    .add("shard", LongType())
    .add("value", BinaryType())
)

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """A batch of rows stored as arrays, sorted by fold and label.

    ``inputs`` has shape (features, rows); ``memo`` holds a cached array for each current job.
    """

    inputs: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    token: np.ndarray
    memo: Mapping[int, np.ndarray]

    def in_folds(self, folds: Iterable[int]) -> np.ndarray:
        """Return a mask of the rows in ``folds``. ``np.isin`` is much slower for so few values."""
        return np.logical_or.reduce([self.fold == fold for fold in folds])

    def around(self, folds: Folds) -> Self:
        """Return a view from the first to the last row of ``folds``, which may span other folds."""
        fold_ids = np.array(folds, dtype=self.fold.dtype)
        starts = self.fold.searchsorted(fold_ids)
        ends = self.fold.searchsorted(fold_ids, "right")
        non_empty = starts < ends
        row_slice = slice(
            min(starts[non_empty], default=0), max(ends[non_empty], default=0)
        )
        return type(self)(*(array[..., row_slice] for array in self[:-1]), self.memo)


class CachedBlocks:
    """A context manager that packs a training set into blocks and caches them until exit.

    Rows are hash-partitioned into shards of bounded size. If there are too few shards to use all
    cores, each is replicated into several lanes that divide the jobs between them. A lost partition
    is recomputed from the training set's staged table. ``scale`` multiplies the block size limits.
    """

    def __init__(
        self,
        training: TrainingSet,
        n_jobs: int,
        convert: Callable[[np.ndarray], np.ndarray],
        scale: int = 1,
    ):
        self._shards = _choose_shard_count(training.size(), n_jobs, training.cores)
        self.lanes = max(1, min(n_jobs, training.cores // self._shards))
        self._superseded: list[DataFrame] = []
        self._remembered: set[int] = set()
        self._settings = ExitStack()

        first_slot = F.pmod(ROW_HASH, F.lit(self._shards)).cast("int") * self.lanes
        slot = F.explode(F.sequence(first_slot, first_slot + self.lanes - 1)).alias(
            "slot"
        )
        self._packed = self._current = (
            training.rows.select(
                slot,
                ROW_HASH,
                FOLD_COL,
                LABEL_COL,
                to_double_struct(training.features).alias("x"),
            )
            .repartitionById(self._shards * self.lanes, "slot")
            .sortWithinPartitions(FOLD_COL, LABEL_COL, ROW_HASH)
            .mapInArrow(
                partial(_pack_blocks, convert, scale * BLOCK_ROWS, scale * BLOCK_BYTES),
                _BLOCKS_SCHEMA,
            )
        )

    def __enter__(self) -> Self:
        self._settings.enter_context(_single_block_batches(self._packed.sparkSession))
        self._packed.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._current.unpersist()
        self._release_superseded()
        self._packed.unpersist()
        self._settings.close()

    def remember[J](
        self, jobs: Mapping[int, J], compute: Callable[[Block, J], np.ndarray]
    ) -> None:
        """Update every block's ``memo`` with a new array per job, cached for later scans.

        Blocks with the previous memo stay cached until the next scan materialises the new ones.
        """
        if self._current is not self._packed:
            self._superseded.append(self._current)
        update_memos = partial(_compute_memos, self._reader(jobs), compute, BLOCK_BYTES)
        self._current = self._current.mapInArrow(update_memos, _BLOCKS_SCHEMA).persist()
        self._remembered = set(jobs)

    def reduce[J, R](
        self,
        jobs: Mapping[int, J],
        measure: Callable[[Block, J], np.ndarray],
        finish: Callable[[J, np.ndarray], R],
        job_bytes: int,
    ) -> dict[int, R]:
        """For each job, sum ``measure`` over all blocks and apply ``finish`` to the total.

        ``job_bytes`` is an upper bound on the size of one sum. Jobs are split across several scans
        if their sums do not fit in one task's memory budget.
        """
        results = {}
        for job_ids in batched(jobs, self.lanes * max(1, TASK_BYTES // job_bytes)):
            results |= self._scan(
                {job_id: jobs[job_id] for job_id in job_ids}, measure, finish, job_bytes
            )
        self._release_superseded()
        return results

    def _reader(self, jobs: Mapping[int, Any]) -> Callable:
        return partial(_loaded, dict(jobs), self.lanes, self._remembered)

    def _release_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()

    def _scan(
        self,
        jobs: Mapping[int, Any],
        measure: Callable,
        finish: Callable,
        job_bytes: int,
    ) -> dict[int, Any]:
        """Tree-aggregate the partial sums, applying ``finish`` wherever the final merge runs."""
        n_partials = self._shards
        read = self._reader(jobs)
        emit = partial(_emit_sums, jobs, finish, max(1, BATCH_BYTES // job_bytes))
        aggregate = partial(
            _aggregate_blocks, read, self.lanes, measure, partial(emit, n_partials == 1)
        )
        sums_df = self._current.mapInArrow(aggregate, _SUMS_SCHEMA)
        while n_partials > 1 and n_partials * len(jobs) * job_bytes > FETCH_BYTES:
            n_partials = math.ceil(n_partials / FAN_IN)
            grouped = sums_df.withColumn("into", F.col("shard") % n_partials).groupBy(
                "job", "into"
            )
            sums_df = grouped.applyInArrow(
                _make_merge_fn(partial(emit, n_partials == 1)), _SUMS_SCHEMA
            )

        values_by_job = defaultdict(list)
        for job_id, _, value in sorted(sums_df.collect()):
            values_by_job[job_id].append(pickle.loads(value))
        if n_partials == 1:
            return {job_id: result for job_id, (result,) in values_by_job.items()}
        return {
            job_id: finish(jobs[job_id], np.sum(values_by_job[job_id], axis=0))
            for job_id in jobs
        }


@contextmanager
def _single_block_batches(spark: SparkSession) -> Iterator[None]:
    """Send one block per Arrow batch, as a task holds several times Spark's 64 MB default."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, BLOCK_BYTES // 2)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _choose_shard_count(n_rows: int, n_jobs: int, cores: int) -> int:
    """Return a shard count that balances load: a divisor or a multiple of the core count.

    Every shard emits partial sums for every job, so smaller shards are used only when there are
    too few jobs for lanes to keep the cores busy.
    """
    target_rows = BLOCK_ROWS if n_jobs >= cores else BLOCK_ROWS // 5
    if n_rows > cores * target_rows:
        return cores * math.ceil(n_rows / (cores * SHARD_ROWS))
    return next(
        n for n in range(1, cores + 1) if cores % n == 0 and n * target_rows >= n_rows
    )


def _pack_blocks(
    convert: Callable, block_rows: int, block_bytes: int, batches: Batches
) -> Batches:
    """Pack batches into blocks, converting on arrival so that only converted rows are buffered."""
    buffer = []
    for batch in filter(len, batches):
        slot = batch["slot"][0].as_py()
        arrays = (
            convert(structs_to_matrix(batch["x"])),
            batch[LABEL_COL].to_numpy().astype(np.uint8),
            batch[FOLD_COL].to_numpy().astype(np.uint16),
            batch[ROW_HASH].to_numpy().astype(np.uint64),
        )
        buffer.append(arrays)
        max_rows = min(
            block_rows,
            math.ceil(block_bytes / sum(array[..., 0].nbytes for array in arrays)),
        )
        while (excess := sum(len(part[-1]) for part in buffer) - max_rows) > 0:
            last_part = buffer.pop()
            yield _serialize_block(
                slot,
                _concat_parts([*buffer, [array[..., :-excess] for array in last_part]]),
            )
            buffer = [[array[..., -excess:] for array in last_part]]
    if buffer:
        yield _serialize_block(slot, _concat_parts(buffer))


def _concat_parts(parts: Iterable[Iterable[np.ndarray]]) -> tuple:
    return *(np.concatenate(arrays, axis=-1) for arrays in zip(*parts)), {}


def _serialize_block(slot: int, content: tuple | dict) -> pa.RecordBatch:
    return pa.record_batch(
        {"slot": [slot], "block": [pickle.dumps(content, protocol=5)]}
    )


def _loaded(
    jobs: Mapping, lanes: int, remembered: set[int], batches: Batches
) -> Iterator[tuple[int, Block, dict]]:
    """Yield each block with its lane's jobs that have no memo, then again for each memo chunk."""
    for batch in batches:
        for slot, payload in zip(batch["slot"].to_pylist(), batch["block"]):
            content = pickle.loads(payload.as_buffer())
            if isinstance(content, tuple):
                block = Block(*content)
                job_ids = [
                    job_id
                    for job_id in jobs
                    if job_id % lanes == slot % lanes and job_id not in remembered
                ]
            else:
                block = block._replace(memo=content)
                job_ids = [job_id for job_id in content if job_id in jobs]
            yield slot, block, {job_id: jobs[job_id] for job_id in job_ids}


def _compute_memos(
    read: Callable, compute: Callable, part_bytes: int, batches: Batches
) -> Batches:
    """Compute each block's memo and emit it in chunks, so row size does not grow with job count."""
    slot, memo_chunk = 0, {}
    for slot, block, jobs in read(batches):
        if not block.memo:
            if memo_chunk:
                yield _serialize_block(slot, memo_chunk)
            memo_chunk = {}
            yield _serialize_block(slot, tuple(block))
        for job_id, job in jobs.items():
            array = compute(block, job)
            if (
                memo_chunk
                and sum(value.nbytes for value in memo_chunk.values()) + array.nbytes
                > part_bytes
            ):
                yield _serialize_block(slot, memo_chunk)
                memo_chunk = {}
            memo_chunk[job_id] = array
    if memo_chunk:
        yield _serialize_block(slot, memo_chunk)


def _aggregate_blocks(
    read: Callable, lanes: int, measure: Callable, emit: Callable, batches: Batches
) -> Batches:
    slot, sums = 0, defaultdict(int)
    for slot, block, jobs in read(batches):
        for job_id, job in jobs.items():
            sums[job_id] += measure(block, job)
    yield from emit(slot // lanes, sums)


def _make_merge_fn(emit: Callable) -> Callable[[pa.Table], pa.Table]:
    def merge(group: pa.Table) -> pa.Table:
        shard_order = np.argsort(group["shard"].to_numpy()).tolist()
        partial_sums = (
            pickle.loads(group["value"][i].as_buffer()) for i in shard_order
        )
        total = {group["job"][0].as_py(): sum(partial_sums)}
        return pa.Table.from_batches(emit(group["into"][0].as_py(), total))

    return merge


def _emit_sums(
    jobs: Mapping,
    finish: Callable,
    per_batch: int,
    complete: bool,
    shard: int,
    sums: Mapping,
) -> Batches:
    for job_ids in batched(sums, per_batch):
        values = (
            finish(jobs[job_id], sums[job_id]) if complete else sums[job_id]
            for job_id in job_ids
        )
        yield pa.record_batch(
            {
                "job": job_ids,
                "shard": [shard] * len(job_ids),
                "value": list(map(pickle.dumps, values)),
            }
        )
