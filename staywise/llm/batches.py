"""Helpers for running vectorized functions over text columns in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the text; this keeps them close to the CPU cache size.
SLICE_BYTES = 2**20

# Several copies of each Arrow batch are held off-heap, which is costly at Spark's default of 64 MB.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 6 * 2**20

Batches = Iterator[pa.RecordBatch]


def whole_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` sanitized by :func:`whole_text`."""
    _limit_arrow_batch_size(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), whole_text().alias("text"))


def map_texts(
    func: Callable[..., pa.Array | list],
    return_type: str,
    *text_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as a UDF that takes one Arrow array per text column and returns ``return_type``."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(values: pa.Array | list) -> pa.Array:
        return (
            pa.array(values, arrow_type)
            if isinstance(values, list)
            else values.cast(arrow_type)
        )

    def process_batch(*batch: pa.Array) -> pa.Array:
        sizes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) for column in batch
        )
        results = (
            func(*(text[rows] for text in batch))
            for rows in slice_by_size(sizes, slice_bytes)
        )
        return pa.chunked_array(map(cast_result, results), arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(*map(whole_text, text_cols))


def split_text_batches(batches: Batches, max_bytes: int) -> Batches:
    """Split batches so that each holds at most about ``max_bytes`` of ``text``."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[rows]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Return consecutive row slices that each total at most ``max_size``, excluding their last row."""
    slice_ids = (np.cumsum(sizes) - sizes) // max_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def record(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns. Spark evaluates the struct only once."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def broadcast_model_loader[T](
    spark: SparkSession, build: Callable[[bytes], T], path: str
) -> Callable[[], T]:
    """Broadcast a model file and return a loader that calls ``build`` on it once per Python worker.

    Only the driver needs access to the file. Workers reuse the broadcast value across tasks, so the
    model and anything it has cached are reused too.
    """
    with open(path, "rb") as model_file:
        broadcast = spark.sparkContext.broadcast({"content": model_file.read()})

    def load_model() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(state["content"])
        return state["built"]

    return load_model


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)
