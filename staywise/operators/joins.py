"""A many-to-one lookup join that handles large lookup tables and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import sql

BROADCAST_BYTES = 32 * 2**20

# Keys with at least this fraction of the sampled rows are salted, which caps hot keys at about 500.
# Adaptive query execution handles the remaining skew from less frequent keys.
_HOT_KEY_FRACTION = 0.002
_KEY_SAMPLE_SIZE = 50_000

# Salts are hash-partitioned. With only one salt per task, some tasks would get several and about a
# third would get none.
_SALTS_PER_TASK = 8
_SALT = "_salt"


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a flat ``table``'s row size: 8 bytes per column plus string and binary lengths."""
    var_length_cols = [
        sql.column(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    length_exprs = (f"coalesce(octet_length({col}), 0)" for col in var_length_cols)
    return F.expr(" + ".join([f"{8 * (len(table.columns) + 1)}L", *length_exprs]))


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate the total in-memory size of a flat ``table`` in bytes."""
    return table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    table_bytes: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to the lookup ``table``, which must have at most one row per ``key``.

    The lookup table is broadcast if it is small enough; its size is estimated unless
    ``table_bytes`` is given. Otherwise both sides are shuffled, with hot and null keys salted
    across all partitions. Pass ``keys_from`` to detect hot keys from a DataFrame that is cheaper
    to scan than ``rows``.
    """
    if table_bytes is None:
        table_bytes = estimate_table_bytes(table)
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left")

    is_hot = _is_hot_key(rows if keys_from is None else keys_from, key)
    n_partitions = get_shuffle_partitions(rows)
    n_salts = _SALTS_PER_TASK * n_partitions
    # Include the partition ID so that exact duplicate rows do not all hash to the same salt.
    salt = F.expr(f"pmod(hash(spark_partition_id(), *), {n_salts})")
    salted_df = rows.withColumn(
        _SALT, F.when(is_hot | F.col(key).isNull(), salt).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    replicated_df = table.withColumn(_SALT, F.explode(salt_values))
    if table_bytes <= BROADCAST_BYTES * n_partitions:
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting.
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [key, _SALT], "left").drop(_SALT)


def get_shuffle_partitions(table: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``table``'s Spark session."""
    conf = table.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _is_hot_key(rows: DataFrame, key: str) -> Column:
    """Build a predicate matching the ``key`` values that make up a large fraction of ``rows``.

    It only affects load balancing, never the join result, so a fixed-size sample is sufficient.
    Keys are compared by hash, which is compact regardless of the key's type or length.
    """
    key_hash_sql = f"string(xxhash64(string({sql.column(key)})))"
    n_rows = max(rows.count(), 1)
    n_sampled = min(n_rows, _KEY_SAMPLE_SIZE)
    sample_df = rows.selectExpr(f"{key_hash_sql} AS key").sample(
        n_sampled / n_rows, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .filter(F.col("count") >= _HOT_KEY_FRACTION * n_sampled)
    )
    return F.expr(
        sql.in_list_sql(
            key_hash_sql, [key_hash for key_hash, _ in hot_keys_df.collect()]
        )
    )
