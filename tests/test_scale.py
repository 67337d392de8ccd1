"""Scalability tests: scan pruning, data skew and broadcast size limits."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from staywise.operators import joins, metrics, ranking
from staywise.plans import history, inputs, scoring
from staywise.sources.storage import Store, create_small_df
from staywise.streaming.runner import deduplicate_stream
from tests.support import get_physical_plan, collect_sorted_rows, session_setting

N_ROWS = 90_000


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and partition coalescing so small test data is planned like large data."""
    override_conf = partial(session_setting, spark)
    with (
        override_conf("spark.sql.autoBroadcastJoinThreshold", "-1"),
        override_conf("spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "SortMerge"), (500_000, "ShuffledHash")]
)
def test_lookup_above_broadcast_limit_is_joined_without_skew(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    join_key = F.expr(
        "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN NULL ELSE string(id) END"
    )
    lookup_df = spark.range(N_ROWS // 2).selectExpr("string(id) AS key", "id AS found")
    joined_df = joins.join_lookup(
        spark.range(N_ROWS).withColumn("key", join_key), lookup_df, "key"
    )
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and join in get_physical_plan(joined_df)

    is_correct = F.expr("found <=> if(bigint(key) < 45000, bigint(key), NULL)")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.bool_and(is_correct))
        .collect()
    )
    assert sum(size for _, size, _ in partition_stats) == N_ROWS
    assert all(
        all_correct and size < N_ROWS / 4 for _, size, all_correct in partition_stats
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("as_key", ["unhex(md5(string({})))", "int({})"])
def test_hot_key_of_any_type_is_spread_across_partitions(spark, monkeypatch, as_key):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    skewed_df = spark.range(N_ROWS).selectExpr(
        f"{as_key.format('if(id % 3 = 0, 7, id)')} AS key", "id"
    )
    lookup_df = spark.range(N_ROWS).selectExpr(
        f"{as_key.format('id')} AS key", "id AS found"
    )
    counts_df = (
        joins.join_lookup(skewed_df, lookup_df, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.count("found"))
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 4


def test_gini_window_partitions_are_not_skewed(spark):
    score = F.expr("if(id % 3 = 0, 0.5D, 0.5D + id * 1e-15)")
    scores_df = spark.range(N_ROWS).withColumns(
        {"score": score, "churn": F.col("id") % 2}
    )
    ties_df = metrics.aggregate_tied_scores(scores_df, by=[])
    bucketed_df = ranking.with_bucket(
        ties_df, "score", ranking.compute_bucket_edges(scores_df, "score")
    )
    assert (
        max(size for _, size in bucketed_df.groupBy(ranking.BUCKET).count().collect())
        < N_ROWS / 15
    )


def test_jobs_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        gini_plan = get_physical_plan(history.gini_by_model(spark, small_dir))
        accuracy_plan = get_physical_plan(history.training_accuracy(spark, small_dir))
    read_schemas = re.findall(r"ReadSchema: (\S+)", gini_plan)
    assert read_schemas == [
        "struct<churn:int,prob_logistic:double,prob_rf:double,prob_xgb:double>"
    ]
    assert "EqualTo(train_test,train)" in accuracy_plan


def test_validation_plan_has_no_sort(spark, small_dir):
    assert "Sort" not in get_physical_plan(inputs.read_valid_accounts(spark, small_dir))


def test_call_list_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_physical_plan(scoring.retention_call_list(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_hot_key_duplicates_are_dropped_before_state_store(spark, store: Store):
    source_df = store.write(
        "rows", spark.range(N_ROWS).selectExpr("if(id % 3 = 0, 0, id) AS id")
    )
    stream_df = spark.readStream.schema(source_df.schema).parquet(
        f"{store.root}/rows.parquet"
    )
    query = (
        deduplicate_stream(stream_df, "id")
        .writeStream.trigger(availableNow=True)
        .start(format="noop", checkpointLocation=store.folder("progress").root)
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numRowsUpdated == N_ROWS * 2 // 3 + 1
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < N_ROWS / 1_000


def test_deduplication_sends_only_keys_to_python_without_precision_loss(spark):
    ids = [None, 2**60, 2**60 + 1]
    df = create_small_df(
        spark, [(key, "x") for key in ids * 2], "id long, text string"
    ).coalesce(1)
    deduplicated_df = deduplicate_stream(df, "id")
    assert re.search(
        r"ArrowEvalPython \[is_first\(id#\d+L\)", get_physical_plan(deduplicated_df)
    )
    assert collect_sorted_rows(deduplicated_df) == [(key, "x") for key in ids]
