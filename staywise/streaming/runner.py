"""Helpers for running checkpointed streaming queries over all available input."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.sources.storage import Store
from staywise.sources.versioned import VersionedTable

# State never expires in these jobs, since duplicates and late rows can arrive at any time. It is
# therefore stored in RocksDB rather than on the executor heap, unless the session overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` value, including null, no matter how late duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a key to the same task.
    Deduplicating within each Arrow batch first prevents a hot key from overloading that task.
    Only the key column is sent from the JVM to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        # Indices are assigned in order of appearance, so only a new key raises the running maximum.
        indices = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        return pa.array(np.diff(np.maximum.accumulate(indices), prepend=-1) > 0)

    return stream.filter(is_first_occurrence.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def catch_up(
    stream: DataFrame,
    out: Store,
    store_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all files added since the last checkpoint in ``out``, blocking until done.

    After an interruption, Spark replays the uncommitted batch with the same batch ID, so
    ``store_batch`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(store_batch)
        .option("checkpointLocation", out.folder("progress").root)
        .trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    unset_keys = [name for name in _STATE_STORE_CONF if conf.get(name, None) is None]
    try:
        for name in unset_keys:
            conf.set(name, _STATE_STORE_CONF[name])
        query = writer.start()
    finally:
        for name in unset_keys:
            conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_running_aggregate(
    aggregate_df: DataFrame,
    out: Store,
    name: str,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Process available input, publishing ``derive`` of the running aggregate after each batch."""
    table = VersionedTable(out.folder(name))
    catch_up(
        aggregate_df,
        out,
        lambda batch_df, _: table.publish(derive(batch_df)),
        "complete",
    )
    return table.read()
