"""Sequence packing for training data, with a per-partition bound on wasted capacity.

Only documents longer than a sequence are split (Ding et al., Fewer Truncations Improve Language
Modeling, ICML 2024). The pieces are hashed into partitions of bounded size, each packed by best-fit
decreasing and compared with a lower bound. Partitions that exceed their bound are put in small
groups, and each group's underfilled sequences are pooled and repacked. Packing uses only lengths.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm import ragged
from staywise.llm.batches import (
    Batches,
    select_id_and_text,
    broadcast_model_loader,
    split_text_batches,
)
from staywise.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from staywise.llm.tokenizing import ENCODE_BYTES, TextEncoder
from staywise.sources.storage import stage_as_parquet

PIECES_PER_PARTITION = 50_000
EXCHANGE_ROUNDS = 3

_PARTITIONS_PER_EXCHANGE = 4
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_SCHEMA = (
    "item long, length long, partition long, bin long, offset long, lower_bound long"
)


class PackingResult(NamedTuple):
    """Pieces with their ``sequence_id`` and ``offset``, plus per-partition optimality certificates.

    A partition is optimally packed if its ``n_sequences`` equals its ``lower_bound``.
    Pieces that fill an entire sequence are not assigned to a partition.
    """

    pieces: DataFrame
    certificates: DataFrame


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split them into pieces of up to ``capacity`` tokens.

    Each row has the ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document,
    its ``length`` and its ``ids`` as little-endian 32-bit integers. A null or empty text yields only
    ``end_id``. Duplicate rows and rows with a null id are processed like any other.
    """
    encoder = broadcast_model_loader(
        documents.sparkSession, TextEncoder, tokenizer_path
    )
    return select_id_and_text(documents).mapInArrow(
        partial(_chunk_batches, encoder, end_id, capacity), _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    exchange_rounds: int = EXCHANGE_ROUNDS,
) -> PackingResult:
    """Pack rows with a ``length`` from 1 to ``capacity`` into as few sequences as possible.

    Each row is placed exactly once and keeps its columns, except that any existing ``sequence_id``
    or ``offset`` is replaced. Offsets are contiguous from 0, longest piece first, with ties broken
    by read order. Repacking stops early once a round fails to reduce the sequence count.
    """
    row_struct = F.struct(pieces.drop("sequence_id", "offset")["*"]).alias("row")
    # Materialise the item ids before using them so they stay stable across task retries.
    item_id = F.monotonically_increasing_id().alias("item")
    items = stage_as_parquet(
        pieces.select(item_id, F.col("length").cast("long"), row_struct)
    )
    is_short = F.col("length") < capacity
    is_valid = F.col("length").between(1, capacity).eqNullSafe(True)
    n_short, n_invalid = items.agg(F.count_if(is_short), F.count_if(~is_valid)).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )

    partition_id = F.pmod(
        F.xxhash64("item"), F.lit(max(1, math.ceil(n_short / pieces_per_partition)))
    )
    partitioned_df = items.where(is_short).select(
        "item", "length", partition_id.alias("partition")
    )
    plan = stage_as_parquet(
        partitioned_df.groupBy("partition").applyInPandas(
            _make_pack_fn(capacity), _PLAN_SCHEMA
        )
    )
    plan = _repack_suboptimal_partitions(plan, capacity, exchange_rounds)

    sequence_id = (F.shiftleft("partition", 32) + F.col("bin")).alias("sequence_id")
    packed_df = (
        items.where(is_short).join(plan, "item").select("row.*", sequence_id, "offset")
    )
    full_length_df = items.where(~is_short).select(
        "row.*", -1 - F.col("item"), F.lit(0).cast("long")
    )
    return PackingResult(packed_df.union(full_length_df), _summarise_partitions(plan))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _chunk_batches(
    encoder: Callable[[], TextEncoder], end_id: int, capacity: int, batches: Batches
) -> Batches:
    for batch in split_text_batches(batches, ENCODE_BYTES):
        ids, offsets = encoder().encode(batch["text"], end_id)
        piece_offsets = ragged.lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = ragged.offsets_to_row_ids(piece_offsets)
        piece_indices = ragged.places(piece_offsets)
        boundaries = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(ids)
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(boundaries),
            "ids": ragged.to_binary(
                ids.astype("<u4").view(np.uint8), 4 * boundaries
            ).cast(pa.binary()),
        }
        yield pa.record_batch(columns)


def _summarise_partitions(plan: DataFrame) -> DataFrame:
    return plan.groupBy("partition").agg(
        F.count("*").alias("n_pieces"),
        (F.max("bin") + 1).alias("n_sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )


def _repack_suboptimal_partitions(
    plan: DataFrame, capacity: int, max_rounds: int
) -> DataFrame:
    """Repack groups of partitions that exceed their lower bound, regrouping them each round."""
    is_suboptimal = F.col("n_sequences") > F.col("lower_bound")
    prev_n_sequences = None
    for round_no in range(max_rounds):
        certificates = _summarise_partitions(plan)
        n_suboptimal, n_sequences = certificates.agg(
            F.count_if(is_suboptimal), F.sum("n_sequences")
        ).first()
        if n_suboptimal < 2 or n_sequences == prev_n_sequences:
            break
        hash_rank = F.expr(
            f"row_number() OVER (ORDER BY hash(partition, {round_no}), partition) - 1"
        )
        group_id = F.floor(hash_rank / _PARTITIONS_PER_EXCHANGE).alias("meeting")
        group_assignments = certificates.where(is_suboptimal).select(
            "partition", group_id
        )
        joined_df = plan.join(group_assignments, "partition", "left")
        repack_groups = joined_df.where("meeting IS NOT NULL").groupBy("meeting")
        optimal_df = joined_df.where("meeting IS NULL").drop("meeting")
        plan = stage_as_parquet(
            repack_groups.applyInPandas(
                _make_exchange_fn(capacity), _PLAN_SCHEMA
            ).unionByName(optimal_df)
        )
        prev_n_sequences = n_sequences
    return plan


def _make_pack_fn(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack_partition(items: pd.DataFrame) -> pd.DataFrame:
        return _finalise_partition_plan(_packed(items, capacity), capacity)

    return pack_partition


def _make_exchange_fn(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def repack_group(plan: pd.DataFrame) -> pd.DataFrame:
        """Repack a group's underfilled bins and redistribute them round-robin if fewer are needed."""
        plan = plan.drop(columns="meeting")
        is_underfilled = (
            plan.groupby(["partition", "bin"])["length"].transform("sum") < capacity
        )
        repacked = _packed(plan[is_underfilled], capacity)
        if repacked["bin"].nunique() >= (repacked["offset"] == 0).sum():
            return plan
        partition_ids = np.unique(plan["partition"])
        repacked["partition"] = partition_ids[repacked["bin"] % len(partition_ids)]
        repacked["bin"] += plan["bin"].max() + 1
        partitions = pd.concat([plan[~is_underfilled], repacked]).groupby("partition")
        return pd.concat(
            [_finalise_partition_plan(items, capacity) for _, items in partitions]
        )

    return repack_group


def _packed(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    items = items.sort_values("item")
    return items.assign(bin=best_fit_decreasing(items["length"].to_numpy(), capacity))


def _finalise_partition_plan(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Renumber a partition's bins from 0, and add item offsets and the bin-count lower bound."""
    items = items.sort_values(["bin", "length", "item"], ascending=[True, False, True])
    bins = items.groupby("bin")
    return items.assign(
        bin=bins.ngroup(),
        offset=bins["length"].cumsum() - items["length"],
        lower_bound=bin_count_lower_bound(items["length"].to_numpy(), capacity),
    )
