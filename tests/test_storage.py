"""Tests for table storage, CSV reports, versioned tables and staging of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staywise.plans import preparation, scoring, scoring_sql, stages
from staywise.sources import versioned
from staywise.sources.csv_files import read_csv
from staywise.sources.storage import (
    Store,
    UnfinishedTableError,
    get_checkpoint_dir,
    create_small_df,
    stage_as_parquet,
)
from staywise.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    session_setting,
)


def with_failing_assertion(df):
    return df.filter(F.assert_true(F.col("id") < 0).isNull())


def highest_per_id(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def test_overwrite_removes_old_partitions(spark, store):
    df = create_small_df(spark, [("train", 1), ("test", 2)], "side string, x int")
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        store.write("table", df, partition_by="side")
        overwritten_df = store.write("table", df.filter("x = 1"), partition_by="side")
    assert collect_sorted_rows(overwritten_df) == [("train", 1)]


def test_csv_round_trip_preserves_report_values(spark, store):
    rows = [(" a ", 1, 0.1), ('x,"y"\\', None, 1e-20), ("\U0001f4f6", 3, None)]
    store.write_csv(
        "report", create_small_df(spark, rows, "category string, n int, rate double")
    )
    assert collect_sorted_rows(read_csv(spark, f"{store.root}/report.csv")) == rows


def test_csv_round_trip_preserves_quoted_line_breaks(spark, store):
    rows = [("\n", 1), ('a\n"b",\n\nc', 2), ("d\r\ne\r", 3)]
    store.write_csv("notes", create_small_df(spark, rows, "Note string, callID int"))
    assert (
        collect_sorted_rows(read_csv(spark, f"{store.root}/notes.csv", multi_line=True))
        == rows
    )


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    lines = [
        "customerID,calls,usage.gb,autopay,plan",
        "007,NA,1.5,TRUE,None",
        "7,2,nan,null,tv",
    ]
    (tmp_path / "rows.csv").write_text("\n".join([*lines, "8, ,-inf,,"]))
    df = read_csv(spark, str(tmp_path / "rows.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        ("007", None, 1.5, True, "None"),
        ("7", 2, None, None, "tv"),
        ("8", None, None, None, None),
    ]


def test_resume_rejects_partially_written_stage(spark, store, awkward_dir):
    stages.clean(store, Store(spark, awkward_dir).read("accounts"))
    with pytest.raises(PySparkException):
        store.write("cleaned", with_failing_assertion(spark.range(9)))
    with pytest.raises(UnfinishedTableError, match="cleaned"):
        preparation.resume_preparation(spark, store.root)


def test_small_upserts_write_only_deltas_until_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_CHANGE_SETS", 3)
    table = VersionedTable(store, highest_per_id)
    table.upsert(spark.range(50_000).withColumn("value", F.lit(0)))
    for value in (2, 1):
        table.upsert(spark.range(49_999, 50_001).withColumn("value", F.lit(value)))
    expected = [(0, 49_999), (2, 2)]
    assert len(store.finished("*whole")) == 1
    assert collect_sorted_rows(table.read().groupBy("value").count()) == expected

    table.upsert(spark.range(5).withColumn("value", F.lit(0)))
    _, compacted_version = store.finished("*whole")
    assert (
        collect_sorted_rows(store.read(compacted_version).groupBy("value").count())
        == expected
    )


def test_failed_upsert_leaves_previous_version_readable(spark, store):
    table = VersionedTable(store, highest_per_id)
    with pytest.raises(UnfinishedTableError):
        table.read()
    table.publish(spark.range(2).withColumn("value", F.lit(0)))
    updates_df = spark.range(1, 3).withColumn("value", F.lit(1))
    with pytest.raises(PySparkException):
        table.upsert(with_failing_assertion(updates_df))
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]
    table.upsert(updates_df)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 1)]


def test_upsert_skips_listing_old_versions_and_read_tolerates_stale_pointer(
    spark, store, monkeypatch
):
    table, listed_versions = VersionedTable(store), []
    for size in range(1, 4):
        table.publish(spark.range(size))

    def spy_finished(self, pattern, original=Store.finished):
        listed_versions.extend(versions := original(self, pattern))
        return versions

    monkeypatch.setattr(Store, "finished", spy_finished)
    table.upsert(spark.range(5))
    assert min(listed_versions) == "v000000003-whole"
    for stale_pointer in ("", "v000000001-whole"):
        store.write_note("_last_whole", stale_pointer)
        assert table.read().count() == 5


def test_incremental_upserts_match_single_batch_result(spark, store, awkward_dir):
    source_store = Store(spark, awkward_dir)
    input_store = store.folder("inputs")
    input_store.write("accounts", source_store.read("accounts"))
    for parity in (0, 1):
        input_store.write(
            "account_feed",
            source_store.read("account_feed").filter(f"snapshot_id & 1 = {parity}"),
        )
        actual_df = scoring.upsert_current_scores(
            spark, input_store.root, store.root, awkward_dir
        )
    assert_same_rows(actual_df, run_sql(scoring_sql.CURRENT_SCORES, awkward_dir))


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_uri = Path(get_checkpoint_dir(spark).removeprefix("file:")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in stage_as_parquet(spark.range(9)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
