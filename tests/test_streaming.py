"""Streams must end as the batch statement does, however rows arrive and whenever a run stops."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from staywise.plans import loading_sql, scoring_sql
from staywise.sources.storage import Store
from staywise.streaming import jobs, jobs_sql, runner
from tests import awkward
from tests.support import assert_same_rows, run_sql, run_concurrently

REFERENCE_SQL = {
    jobs.stream_load_exports: jobs_sql.FILE_RECEIPTS,
    jobs.stream_score_feed: scoring_sql.SCORED_SNAPSHOTS,
    jobs.stream_current_scores: scoring_sql.LATEST_SNAPSHOT_SCORES,
    jobs.stream_category_rates: jobs_sql.CATEGORY_RATES,
    jobs.stream_daily_feed_profile: jobs_sql.DAILY_INPUT_PROFILE,
    jobs.stream_gains_curves: jobs_sql.GAINS_BY_SPLIT,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def runs(spark, folder):
    """Each job's two runs. The first dies after storing its second batch, before Spark notes that.

    A third file arrives before the second run. Copies of a row lie in different files.
    """
    tables = awkward.make_tables()

    def deliver(part):
        for name, rows in tables.items():
            if not name.startswith("saved"):
                awkward.write_table(folder, name, rows[part::3], part)

    def catch_up_and_die(
        stream, out, store_batch, output_mode="append", real=runner.catch_up
    ):
        def store_and_die(batch, batch_id):
            store_batch(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        real(stream, out, store_and_die, output_mode)

    calls = {
        job: partial(
            job, spark, str(folder), str(folder / job.__name__), files_per_batch=1
        )
        for job in REFERENCE_SQL
    }
    release = {name: rows for name, rows in tables.items() if name.startswith("saved")}
    awkward.write_tables(folder, release)
    deliver(0)
    deliver(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "catch_up", catch_up_and_die)
        patch.setattr(jobs, "catch_up", catch_up_and_die)
        stopped = run_concurrently(calls)
    deliver(2)
    return stopped, run_concurrently(calls)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_a_restart_neither_loses_nor_doubles_rows(job, runs, folder):
    stopped, restarted = runs
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        stopped[job].result()
    assert_same_rows(restarted[job].result(), run_sql(REFERENCE_SQL[job], str(folder)))


@pytest.mark.usefixtures("runs")
def test_streamed_uploads_leave_the_tables_of_the_batch_load(spark, folder):
    out = Store(spark, str(folder / "stream_load_exports"))
    loaded = out.read_batches("accounts")
    rejected = out.read_batches("rejected_lines")
    assert_same_rows(loaded, run_sql(loading_sql.LOADED_EXPORTS, str(folder)))
    assert_same_rows(rejected, run_sql(loading_sql.REJECTED_LINES, str(folder)))


@pytest.mark.usefixtures("runs")
def test_a_run_without_new_files_changes_nothing(spark, folder):
    again = jobs.stream_score_feed(
        spark, str(folder), str(folder / "stream_score_feed")
    )
    assert_same_rows(again, run_sql(scoring_sql.SCORED_SNAPSHOTS, str(folder)))
