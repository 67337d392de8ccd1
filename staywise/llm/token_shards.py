"""Store a tokenized corpus as compressed wavelet-matrix shards, queryable without decoding.

Each shard is a single-row, Zstandard-compressed Parquet file, so writes go through Spark's commit
protocol on any file system and a training data loader can read it without Spark. Its columns are:

    part, part_start   the shard's range partition, and its token offset within that partition
    doc_ids, doc_ends  the ascending ids of its whole documents, and their exclusive end offsets
    alphabet, planes   the wavelet matrix of their tokens

The ``parts`` table holds each partition's global token offset. It is written last and marks the
corpus as complete.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm import ragged
from staywise.llm.batches import (
    Batches,
    select_id_and_text,
    broadcast_model_loader,
    slice_by_size,
    split_text_batches,
)
from staywise.llm.tokenizing import ENCODE_BYTES, TextEncoder
from staywise.llm.wavelet import BitPlane, WaveletMatrix
from staywise.operators.joins import join_lookup, get_shuffle_partitions
from staywise.sources.storage import Store, create_small_df

SHARD_TOKENS = 2**22
DOCUMENTS_PER_PART = 100_000

_SHARD_SCHEMA = (
    "part int, part_start long, doc_ids array<long>, doc_ends array<long>, "
    "alphabet array<int>, planes array<binary>"
)
_COUNTS_SCHEMA = "token int, n long"
_TOKENS_PER_BATCH = 2**19
_FULL_RANGE = range(2**62)


class Shard(NamedTuple):
    """The ids, token offsets and tokens of a run of consecutive documents."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def open(cls, path: str) -> Self:
        """Read a shard file without Spark."""
        return cls.from_row(pq.read_table(path).to_struct_array()[0])

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Self:
        """Deserialize a shard from a stored row."""
        offsets = np.append(0, row["doc_ends"].values)
        planes = [BitPlane(packed) for packed in row["planes"].as_py()]
        tokens = WaveletMatrix(
            int(offsets[-1]), row["alphabet"].values.to_numpy(), planes
        )
        return cls(row["doc_ids"].values, offsets, tokens)

    def to_row(self, partition_id: int, partition_offset: int) -> pa.RecordBatch:
        """Serialize the shard to a single-row record batch."""
        planes = [plane.packed for plane in self.tokens.planes]
        columns = {
            "part": pa.array([partition_id], pa.int32()),
            "part_start": [partition_offset],
            "doc_ids": ragged.to_lists(self.doc_ids, [0, len(self.doc_ids)]),
            "doc_ends": [self.offsets[1:]],
            "alphabet": [self.tokens.alphabet],
            "planes": pa.array([planes], pa.list_(pa.binary())),
        }
        return pa.record_batch(columns)

    def places(self, positions: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Map each shard position to its ``doc_id`` and its ``offset`` within that document."""
        doc_indices = self.offsets.searchsorted(positions, side="right") - 1
        return {
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


@dataclass(frozen=True)
class TokenCorpus:
    """A folder of token shards. Positions are zero-based token offsets into the whole corpus."""

    store: Store

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Tokenize documents, append ``end_id`` to each, and write them in ascending id order.

        A null or empty text is stored as just ``end_id``. Null ids sort first, rows with the same
        id are ordered by text hash, and duplicate rows are kept. A shard ends with the document
        that crosses a multiple of ``shard_tokens``. Fails if the folder already contains shards.
        """
        spark = documents.sparkSession
        df = select_id_and_text(documents)
        n_partitions = max(
            get_shuffle_partitions(df), math.ceil(df.count() / DOCUMENTS_PER_PART)
        )
        encoder = broadcast_model_loader(spark, TextEncoder, tokenizer_path)
        build_shards = partial(_build_shards, encoder, end_id, shard_tokens)
        sort_keys = ("doc_id", F.xxhash64("text"))
        sorted_df = df.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
            "maxRecordsPerFile", 1
        ).parquet(f"{folder}/shards.parquet", compression="zstd")

        store = Store(spark, folder)
        n_tokens = F.sum(F.element_at("doc_ends", -1)).alias("n_tokens")
        partition_sizes = store.read("shards").groupBy("part").agg(n_tokens)
        partition_start = F.expr("sum(n_tokens) OVER (ORDER BY part) - n_tokens")
        store.write("parts", partition_sizes.withColumn("start", partition_start))
        return cls(store)

    def documents(self) -> DataFrame:
        """Return each document's start, length and ``ids`` as little-endian 32-bit integers."""
        return self._from_shards(
            _decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def count(
        self, tokens: Sequence[int], start: int = 0, stop: int = _FULL_RANGE.stop
    ) -> DataFrame:
        """Count the occurrences of each token in the position range ``[start, stop)``."""
        query_tokens = np.unique(np.array(tokens, dtype=np.int32))

        def count_in_shard(shard: Shard, first: int) -> Batches:
            shard_counts = [
                shard.tokens.count(token, start - first, stop - first)
                for token in query_tokens
            ]
            yield pa.record_batch(
                {"token": query_tokens, "n": pa.array(shard_counts, pa.int64())}
            )

        counts = self._from_shards(count_in_shard, _COUNTS_SCHEMA, range(start, stop))
        zero_counts = create_small_df(
            self.store.spark, [(token, 0) for token in query_tokens], _COUNTS_SCHEMA
        )
        return counts.union(zero_counts).groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the position, document id and document offset of every occurrence of a token."""

        def locate_in_shard(shard: Shard, first: int) -> Batches:
            local_positions = shard.tokens.locate(token)
            yield pa.record_batch(
                {"position": first + local_positions, **shard.places(local_positions)}
            )

        return self._from_shards(
            locate_in_shard, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the token, document id and document offset at each in-range position."""
        query_positions = np.array(positions, dtype=np.int64)

        def lookup_in_shard(shard: Shard, first: int) -> Batches:
            in_shard = query_positions[
                (query_positions >= first)
                & (query_positions < first + shard.tokens.length)
            ]
            tokens = shard.tokens.access(in_shard - first)
            yield pa.record_batch(
                {
                    "position": in_shard,
                    "token": tokens,
                    **shard.places(in_shard - first),
                }
            )

        span = range(min(positions, default=0), max(positions, default=-1) + 1)
        return self._from_shards(
            lookup_in_shard, "position long, token int, doc_id long, offset long", span
        )

    def _from_shards(
        self,
        shard_fn: Callable[[Shard, int], Batches],
        schema: str,
        span: range = _FULL_RANGE,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard and its first corpus position, and return the rows.

        The scan uses Parquet statistics to skip the files of partitions outside ``span``.
        """

        def map_shards(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_struct_array():
                    first = row["start"].as_py() + row["part_start"].as_py()
                    yield from shard_fn(Shard.from_row(row), first)

        parts = self.store.read_finished("parts")
        shards = self.store.read("shards")
        if span != _FULL_RANGE:
            parts = parts.filter(
                f"start < {span.stop} AND start + n_tokens > {span.start}"
            )
            min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
            shards = shards.filter(F.col("part").between(min_part, max_part))
        return join_lookup(shards, parts, "part").mapInArrow(map_shards, schema)


class _EncodedDocument(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


def _build_shards(
    encoder: Callable[[], TextEncoder], end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    documents = _encode(encoder, end_id, batches)
    for _, shard_documents in groupby(
        documents, lambda document: document.start // shard_tokens
    ):
        doc_ids, starts, token_ids = zip(*shard_documents)
        offsets = ragged.lengths_to_offsets(list(map(len, token_ids)))
        shard = Shard(
            pa.array(doc_ids, pa.int64()),
            offsets,
            WaveletMatrix.of(np.concatenate(token_ids)),
        )
        yield shard.to_row(TaskContext.get().partitionId(), starts[0])


def _encode(
    encoder: Callable[[], TextEncoder], end_id: int, batches: Batches
) -> Iterator[_EncodedDocument]:
    start = 0
    for batch in split_text_batches(batches, ENCODE_BYTES):
        token_ids, offsets = encoder().encode(batch["text"], end_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            yield _EncodedDocument(doc_id, start, doc_tokens)
            start += len(doc_tokens)


def _decode_shard(shard: Shard, first: int) -> Batches:
    token_ids = ragged.to_binary(
        shard.tokens.decode().astype("<u4").view(np.uint8), 4 * shard.offsets
    )
    lengths = np.diff(shard.offsets)
    columns = {
        "doc_id": shard.doc_ids,
        "start": first + shard.offsets[:-1],
        "n_tokens": lengths,
    }
    documents = pa.record_batch({**columns, "ids": token_ids.cast(pa.binary())})
    return (
        documents[row_slice] for row_slice in slice_by_size(lengths, _TOKENS_PER_BATCH)
    )
